"""DuckDB reference SQL for the final output of the rating and tag streams. See ``weblog_sql`` for the log streams."""

from tallymill.plans.ratings_sql import RATINGS

USER_ACTIVITY = RATINGS + """
SELECT user_id, n_ratings, user_id IN (SELECT user_id FROM user_cohorts WHERE cohort = 'hot') AS is_hot,
    user_id IN (SELECT user_id FROM user_cohorts WHERE cohort = 'cool') AS is_cool
FROM users
"""

LATEST_RATINGS = RATINGS + """
SELECT * FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

MOVIE_TOP_TAGS = """
SELECT movie_id, CAST(sum(n) AS BIGINT) AS n_uses, first(tag ORDER BY n DESC, tag) AS top_tag, max(n) AS top_uses
FROM (SELECT movie_id, tag, count(*) AS n FROM movie_tags WHERE movie_id IS NOT NULL AND tag IS NOT NULL GROUP BY ALL)
GROUP BY movie_id
"""

RATING_DRIFT = RATINGS + """
SELECT file_name, count(*) AS n_ratings, count(mean_rating) AS n_scored, sqrt(avg(pow(rating - mean_rating, 2))) AS rmse
FROM delivered LEFT JOIN movies USING (movie_id) GROUP BY file_name
"""
