"""DuckDB reference SQL for the file ingestion and stored-table queries. Views are named after the source tables."""

from tallymill.plans.ratings_sql import RATINGS
from tallymill.plans.weblog_sql import LOG

LOG_DESTINATIONS = LOG + """
SELECT CAST(date AS VARCHAR) AS destination, n_requests AS n_lines, total_bytes FROM daily
UNION ALL SELECT 'quarantine', count(*), NULL FROM log WHERE date IS NULL HAVING count(*) > 0
"""

RATING_RECORDS = (
    RATINGS + "SELECT user_id, movie_id, rating, rated_at FROM rating_records"
)

TAG_RECORDS = RATINGS + "SELECT * FROM tag_records"

CHALLENGE_RECORDS = """
WITH parsed AS (
    SELECT list_transform(
        string_split(line, ',')[1:129],
        lambda x: CASE WHEN regexp_full_match(x, ' *-?[0-9]+([.][0-9]+)? *') THEN TRY_CAST(trim(x) AS DOUBLE) END
    ) AS numbers
    FROM challenge_lines
)
SELECT numbers[1:128] AS features, CAST(numbers[129] = 1 AS INTEGER) AS label
FROM parsed WHERE list_count(numbers) = 129 AND numbers[129] IN (-1, 0, 1)
"""

CHALLENGE_COLUMN_TYPES = """
WITH fields AS (
    SELECT unnest(range(129)) AS position, nullif(unnest(string_split(line, ',')[1:129]), '') AS field, line
    FROM challenge_lines WHERE line <> ''
)
SELECT CAST(position AS INTEGER) AS position, '_c' || position AS column_name,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AND count(TRY_CAST(field AS INTEGER)) = count(field)
            THEN 'int'
        WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) AND count(TRY_CAST(field AS BIGINT)) = count(field)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        ELSE 'string' END AS data_type,
    count(field) AS n_values, count(line) - count(field) AS n_null
FROM (SELECT unnest(range(129)) AS position) LEFT JOIN fields USING (position) GROUP BY position
"""

# DuckDB rounds '12.0' when casting to an integer; Spark does not.
LOOSELY_CAST_RATINGS = r"""
SELECT file_name, whole[1] AS user_id, whole[2] AS movie_id, TRY_CAST(f[3] AS DOUBLE) AS rating, whole[4] AS rated_at
FROM (
    SELECT *, list_transform(f, lambda x: TRY_CAST(regexp_extract(x, '^\s*[+-]?[0-9]+\s*$') AS BIGINT)) AS whole
    FROM (SELECT file_name, string_split(line, ',') AS f FROM rating_lines)
)
"""

UPSERTED_RATINGS = RATINGS + """
SELECT user_id, movie_id, rating, rated_at FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM delivered)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

LOG_LINES = "SELECT file_name, line FROM access_log"

POSITIONAL_CHALLENGES = (
    f"SELECT {', '.join(f'c{i} AS _c{i}' for i in range(129))} FROM challenge_train"
)

TAGS_AS_TEXT = """
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(movie_id AS VARCHAR) AS movie_id, nullif(tag, '') AS tag,
    CAST(tagged_at AS VARCHAR) AS tagged_at
FROM movie_tags
"""
