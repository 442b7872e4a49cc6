"""DuckDB reference SQL for the exact rating and tag queries. Views are named after the source tables."""


def _records(table: str, header: str) -> str:
    field_pattern = '("([^"]|"")*"|[^",]*)'
    return f"""
    SELECT file_name, list_transform(
        regexp_extract_all(line || ',', '{field_pattern},', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    ) AS f
    FROM {table} WHERE line NOT IN ('', '{header}') AND regexp_full_match(line, '{field_pattern}(,{field_pattern})*')"""


def _parse_integer_sql(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]+ *') THEN TRY_CAST(trim({field}) AS BIGINT) END"


def _parse_decimal_sql(field: str) -> str:
    cast_expr = f"TRY_CAST(trim({field}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]+([.][0-9]+)? *') AND isfinite({cast_expr}) THEN {cast_expr} END"


def _cohorts_sql(counts_table: str, key: str, partition_by: str = "cohort") -> str:
    return f"""
    SELECT * EXCLUDE (sign) FROM (SELECT unnest(['hot', 'cool']) AS cohort, unnest([-1, 1]) AS sign, * FROM {counts_table})
    QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY sign * n_ratings, {key})
        <= count(*) OVER (PARTITION BY {partition_by}) // 10"""


def _tag_extremes_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS n_tags, first(tag ORDER BY n DESC, tag) AS top_tag, max(n) AS top_uses,
    first(tag ORDER BY n, tag) AS bottom_tag, min(n) AS bottom_uses
FROM (SELECT {key}, tag, count(*) AS n FROM movie_tags WHERE {key} IS NOT NULL AND tag IS NOT NULL GROUP BY ALL)
GROUP BY {key}
"""


def _bias_iteration_sql(iteration: int) -> str:
    return f""", movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(centred - shift) / (1.1 * count(*)) AS shift
    FROM centred_ratings JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id
), users_{iteration} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(centred - shift) / (1.1 * count(*)) AS shift
    FROM centred_ratings JOIN movies_{iteration} USING (movie_id) GROUP BY user_id
)"""


RATINGS = f"""
WITH ratings AS (
    SELECT * FROM movie_ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), rating_records AS (
    SELECT {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS movie_id, {_parse_decimal_sql("f[3]")} AS rating,
        {_parse_integer_sql("f[4]")} AS rated_at, file_name
    FROM ({_records("rating_lines", "userId,movieId,rating,timestamp")})
), delivered AS (
    SELECT * FROM rating_records WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
), tag_records AS (
    SELECT {_parse_integer_sql("f[1]")} AS user_id, {_parse_integer_sql("f[2]")} AS movie_id, f[3] AS tag, {_parse_integer_sql("f[4]")} AS tagged_at
    FROM ({_records("tag_lines", "userId,movieId,tag,timestamp")})
), users AS (
    SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id
), movies AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY movie_id
), user_cohorts AS ({_cohorts_sql("users", "user_id")}
), movie_cohorts AS ({_cohorts_sql("movies", "movie_id")}
)
"""

SPLITS = RATINGS + f""", folded AS (
    SELECT *, CAST(CAST('0x' || md5('fold:123:' || user_id || ':' || movie_id)[1:8] AS BIGINT) % 5 AS INTEGER) AS fold
    FROM ratings
), splits AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS split
), sets AS (
    SELECT *, CASE WHEN fold = 5 - split THEN 'test' ELSE 'train' END AS role
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS split FROM folded)
), tests AS (
    SELECT * FROM sets WHERE role = 'test'
), training_users AS (
    SELECT split, user_id, count(*) AS n_ratings FROM sets WHERE role = 'train' GROUP BY ALL
), training_movies AS (
    SELECT split, movie_id, avg(rating) AS movie_mean,
        sum(sum(rating)) OVER (PARTITION BY split) / sum(count(*)) OVER (PARTITION BY split) AS global_mean
    FROM sets WHERE role = 'train' GROUP BY split, movie_id
), split_cohorts AS ({_cohorts_sql("training_users", "user_id", "split, cohort")}
), errors AS (
    SELECT split, user_id, unnest(['global_mean', 'movie_mean']) AS config,
        unnest([global_mean, movie_mean]) - rating AS error
    FROM tests JOIN training_movies USING (split, movie_id)
)
"""

BANDS = RATINGS + """, bands AS (
    SELECT movie_id, CAST(least(greatest(floor(2 * mean_rating), 1), 10) AS INTEGER) AS cluster FROM movies
), largest AS (
    SELECT cluster, CAST(row_number() OVER (ORDER BY count(*) DESC, cluster) AS INTEGER) AS cluster_rank,
        count(*) AS n_movies
    FROM bands GROUP BY cluster QUALIFY cluster_rank <= 2
)
"""

RATING_MATRIX_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{dimension}' AS dimension, count(*) AS n_keys, min(n) AS min_count, max(n) AS max_count,
    count(*) FILTER (n = 1) AS n_single
FROM (SELECT count(*) AS n FROM movie_ratings GROUP BY {keys})
"""
    for dimension, keys in (
        ("user", "user_id"),
        ("movie", "movie_id"),
        ("pair", "user_id, movie_id"),
    )
)

ROWS_PER_USER = "SELECT user_id, count(*) AS n_rows FROM movie_ratings GROUP BY user_id"

USER_COUNT = (
    "SELECT count(*) AS n_keys FROM (SELECT DISTINCT user_id FROM movie_ratings)"
)

MOVIE_RATING_RANGE = RATINGS + """
SELECT movie_id, max(rating) AS max_rating, min(rating) AS min_rating FROM ratings GROUP BY movie_id
"""

DATED_RATINGS = RATINGS + """
SELECT user_id, movie_id, rating, DATE '1970-01-01' + CAST(floor(rated_at / 86400) AS INTEGER) AS rated_on FROM ratings
"""

RATING_HISTORY = (
    RATINGS + "SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM delivered"
)

FOLDED_RATINGS = SPLITS + "SELECT * FROM folded"

SPLIT_SUMMARY = SPLITS + """
SELECT split, role, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM (SELECT split, unnest(['train', 'test']) AS role FROM splits) LEFT JOIN sets USING (split, role)
GROUP BY split, role
"""

COLD_START_REPORT = SPLITS + """
SELECT split, count(rating) AS n_test,
    count(rating) FILTER (n_ratings IS NOT NULL AND movie_mean IS NOT NULL) AS n_scored,
    count(rating) FILTER (n_ratings IS NULL AND movie_mean IS NOT NULL) AS n_new_user,
    count(rating) FILTER (n_ratings IS NOT NULL AND movie_mean IS NULL) AS n_new_movie,
    count(rating) FILTER (n_ratings IS NULL AND movie_mean IS NULL) AS n_new_both
FROM splits LEFT JOIN tests USING (split)
    LEFT JOIN training_users USING (split, user_id) LEFT JOIN training_movies USING (split, movie_id)
GROUP BY split
"""

USER_ACTIVITY_COHORTS = RATINGS + "SELECT * FROM user_cohorts"

MOST_RATED_MOVIES = (
    RATINGS + "SELECT movie_id, n_ratings FROM movie_cohorts WHERE cohort = 'hot'"
)

ACTIVE_USER_RATINGS = RATINGS + """
SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM user_cohorts WHERE cohort = 'hot')
"""

COHORT_TEST_RATINGS = SPLITS + """
SELECT split, cohort, user_id, movie_id, rating FROM tests JOIN split_cohorts USING (split, user_id)
"""

COHORT_MOVIE_MIX = RATINGS + """
SELECT user_cohort, movie_cohort, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM (VALUES ('hot', 'hot'), ('hot', 'cool'), ('cool', 'hot'), ('cool', 'cool')) AS pairs (user_cohort, movie_cohort)
LEFT JOIN (
    SELECT u.cohort AS user_cohort, m.cohort AS movie_cohort, rating
    FROM ratings JOIN user_cohorts u USING (user_id) JOIN movie_cohorts m USING (movie_id)
) USING (user_cohort, movie_cohort)
GROUP BY user_cohort, movie_cohort
"""

BASELINE_ERRORS = SPLITS + """
SELECT split, config, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY split, config
"""

COHORT_BASELINE_ERRORS = SPLITS + """
SELECT split, config, cohort, count(*) AS n_scored, sqrt(avg(error * error)) AS rmse
FROM errors JOIN split_cohorts USING (split, user_id) GROUP BY split, config, cohort
"""

RMSE_REPORT = f"""
SELECT config, cohort, {", ".join(f"max(rmse) FILTER (split = {split}) AS split_{split}" for split in range(1, 6))}
FROM (SELECT config, unnest(['hot', 'cool']) AS cohort FROM (SELECT unnest(['global_mean', 'movie_mean']) AS config))
LEFT JOIN ({COHORT_BASELINE_ERRORS}) USING (config, cohort)
GROUP BY config, cohort
"""

BIAS_BASELINE = RATINGS + f""", centred_ratings AS MATERIALIZED (
    SELECT user_id, movie_id, rating - (SELECT avg(rating) FROM ratings) AS centred FROM ratings
), users_0 AS (
    SELECT user_id, CAST(0 AS DOUBLE) AS shift FROM users
){"".join(_bias_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT 'user' AS kind, user_id AS id, n_ratings, (SELECT avg(rating) FROM ratings) + shift AS level FROM users_10
UNION ALL SELECT 'movie', movie_id, n_ratings, (SELECT avg(rating) FROM ratings) + shift FROM movies_10
"""

TAGS_OF_RATED_MOVIES = (
    RATINGS
    + "SELECT movie_id, n_ratings, tag FROM tag_records JOIN movies USING (movie_id)"
)

TAG_USAGE_RANKING = """
SELECT tag, row_number() OVER (ORDER BY count(*) DESC, tag) AS rank, count(*) AS n_uses,
    count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag
"""

MOVIE_TAG_EXTREMES = _tag_extremes_sql("movie_id")

USER_TAG_EXTREMES = _tag_extremes_sql("user_id")

COHORT_TOP_TAGS = RATINGS + """
SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, tag) AS INTEGER) AS rank,
    tag, count(*) AS n_uses
FROM movie_tags JOIN user_cohorts USING (user_id) WHERE tag IS NOT NULL GROUP BY cohort, tag QUALIFY rank <= 12
"""

RATING_BAND_MEMBERS = BANDS + "SELECT * FROM bands WHERE cluster = 7"

LARGEST_CLUSTERS = (
    BANDS
    + "SELECT movie_id, cluster, cluster_rank, n_movies FROM bands JOIN largest USING (cluster)"
)

CLUSTER_TAG_EXTREMES = BANDS + """, uses AS (
    SELECT cluster, tag, count(*) AS n_uses FROM movie_tags JOIN bands USING (movie_id)
    WHERE tag IS NOT NULL GROUP BY cluster, tag
)
SELECT cluster_rank, side, cluster, tag, coalesce(n_uses, 0) AS n_uses
FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM largest) LEFT JOIN uses USING (cluster)
QUALIFY row_number() OVER (PARTITION BY cluster, side ORDER BY sign * n_uses, tag) = 1
"""
