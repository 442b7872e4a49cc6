"""DuckDB reference SQL for the exact log queries, run against a view named ``access_log``."""

LOG = r"""
WITH cut AS (
    SELECT file_name, line, string_split(line, ' ') AS tokens,
        nullif(regexp_extract(line, '^([^ ]+) ', 1), '') AS host,
        regexp_extract_all(line, '^[^\[]*\[([^\]]*)\]', 1)[1] AS "timestamp",
        regexp_extract_all(line, '"(.*)"', 1)[1] AS request
    FROM access_log
), log AS (
    SELECT *,
        CASE WHEN regexp_full_match(tokens[-2], '[0-9]+') THEN TRY_CAST(tokens[-2] AS INTEGER) END AS status,
        CASE WHEN regexp_full_match(tokens[-1], '[0-9]+') THEN TRY_CAST(tokens[-1] AS BIGINT) END AS bytes,
        CASE WHEN regexp_matches("timestamp", '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}') AND "timestamp"[8:11] <> '0000'
            THEN CAST(try_strptime("timestamp"[1:11], '%d/%b/%Y') AS DATE) END AS date,
        nullif(regexp_extract(request, '.*/([^/$]*\.mpg)', 1), '') AS name
    FROM cut
), daily AS (
    SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, count(*) AS n_requests,
        CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
    FROM log WHERE date IS NOT NULL GROUP BY date
), weekdays AS (
    SELECT day_of_week, max(n_requests) AS max_count, min(n_requests) AS min_count FROM daily GROUP BY day_of_week
), videos AS (
    SELECT name, count(*) AS n_requests FROM log WHERE name IS NOT NULL GROUP BY name
), daily_videos AS (
    SELECT date, name, count(*) AS n_requests FROM log WHERE date IS NOT NULL AND name IS NOT NULL GROUP BY ALL
), video_lists AS (
    SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY sign * n_requests, name) AS INTEGER) AS rank,
        name, n_requests
    FROM (SELECT *, unnest(['top', 'bottom']) AS side, unnest([-1, 1]) AS sign FROM videos)
    QUALIFY rank <= 12
), july AS (
    SELECT "timestamp", "timestamp"[1:2] AS day,
        CASE WHEN regexp_matches("timestamp", '^[0-9]{2}') THEN TRY_CAST('1995-07-' || day AS DATE) END AS date
    FROM log
)
"""

PARSED_LOG = LOG + 'SELECT host, "timestamp", request, status, bytes, date FROM log'

DATED_REQUESTS = PARSED_LOG + " WHERE date IS NOT NULL"

LOG_REPORTS = LOG + """
SELECT side AS report, rank AS position, name, n_requests FROM video_lists
UNION ALL SELECT 'weekday_max', day_of_week, NULL, max_count FROM weekdays
UNION ALL SELECT 'weekday_min', day_of_week, NULL, min_count FROM weekdays
"""

LOG_QUALITY = LOG + """
SELECT file_name, count(*) AS n_lines, count(*) - count(date) AS n_undated,
    count(*) - count(request) AS n_no_request, count(*) - count(DISTINCT line) AS n_repeats,
    min(date) AS first_date, max(date) AS last_date
FROM log GROUP BY file_name
"""

REQUEST_METHODS = """SELECT file_name, regexp_extract(line, '"([A-Z]+) ', 1) AS method FROM access_log"""

REPLY_TOKENS = (
    LOG
    + "SELECT file_name, tokens[-2] AS status_text, tokens[-1] AS bytes_text FROM cut"
)

WRITTEN_DAY_NUMBERS = LOG + 'SELECT "timestamp", day FROM july'

DATES_IN_MONTH = LOG + "SELECT * FROM july"

REQUEST_WEEKDAYS = (
    LOG
    + "SELECT host, date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week FROM log"
)

DAILY_TRAFFIC = LOG + "SELECT * FROM daily"

DAILY_REQUEST_COUNTS = LOG + "SELECT date, day_of_week, n_requests FROM daily"

DAYS_BY_LOAD = DAILY_REQUEST_COUNTS + " ORDER BY n_requests DESC, date"

WEEKDAY_REQUEST_EXTREMES = LOG + "SELECT * FROM weekdays"

WEEKDAY_EXTREME_DATES = LOG + """
SELECT day_of_week, count(*) AS n_days,
    first(date ORDER BY n_requests DESC, date) AS busiest_date, max(n_requests) AS max_count,
    first(date ORDER BY n_requests, date) AS quietest_date, min(n_requests) AS min_count
FROM daily GROUP BY day_of_week
"""

DAILY_LOAD_IN_WEEKDAY_RANGE = LOG + """
SELECT day_of_week, date, n_requests, max_count, min_count FROM daily JOIN weekdays USING (day_of_week)
"""

FIXED_MONTH_DATES = LOG + """
SELECT date, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, count(*) AS n_requests,
    count(*) FILTER (lower("timestamp"[3:11]) <> '/jul/1995') AS n_other_month
FROM july WHERE date IS NOT NULL GROUP BY date
"""

DAILY_STATUS_TRAFFIC = LOG + """
SELECT date, status, count(*) AS n_requests, count(DISTINCT host) AS n_hosts,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM log WHERE date IS NOT NULL AND status IS NOT NULL GROUP BY date, status
"""

HOST_TRAFFIC_RANKING = LOG + """
SELECT host, row_number() OVER (ORDER BY count(*) DESC, host) AS rank, count(*) AS n_requests,
    count(DISTINCT date) AS n_days, count(DISTINCT request) AS n_different_requests,
    CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM log WHERE host IS NOT NULL AND date IS NOT NULL GROUP BY host
"""

HOST_COHORT_MEDIA = LOG + """, hosts AS (
    SELECT host, count(*) AS n FROM log WHERE host IS NOT NULL AND request IS NOT NULL GROUP BY host
), cohorts AS (
    SELECT cohort, host FROM (SELECT *, unnest(['hot', 'cool']) AS cohort, unnest([-1, 1]) AS sign FROM hosts)
    QUALIFY row_number() OVER (PARTITION BY cohort ORDER BY sign * n, host) <= count(*) OVER (PARTITION BY cohort) // 10
)
SELECT cohort, CAST(row_number() OVER (PARTITION BY cohort ORDER BY count(*) DESC, name) AS INTEGER) AS rank,
    name, count(*) AS n_requests
FROM log JOIN cohorts USING (host) WHERE name IS NOT NULL GROUP BY cohort, name QUALIFY rank <= 12
"""

EXACT_DISTINCT_HOSTS = LOG + """
SELECT level, period, count(*) AS n_requests, count(DISTINCT host) AS n_hosts
FROM (
    SELECT host, unnest(['date', 'weekday', 'all']) AS level,
        unnest([CAST(date AS VARCHAR), CAST(dayofweek(date) + 1 AS VARCHAR), 'all']) AS period
    FROM log WHERE host IS NOT NULL AND date IS NOT NULL
) GROUP BY level, period
"""

VIDEO_LINES = "SELECT file_name, line FROM access_log WHERE contains(line, '.mpg')"

MEDIA_REQUESTS = (
    LOG + "SELECT host, date, request, name FROM log WHERE contains(request, '.mpg')"
)

MEDIA_REQUEST_COUNTS = LOG + "SELECT * FROM videos"

MEDIA_TOP_BOTTOM = LOG + "SELECT * FROM video_lists"

MOST_REQUESTED_MEDIA = (
    LOG + "SELECT name, n_requests, rank FROM video_lists WHERE side = 'top'"
)

LEAST_REQUESTED_MEDIA = (
    LOG + "SELECT name, n_requests, rank FROM video_lists WHERE side = 'bottom'"
)

DAILY_MEDIA_COUNTS = LOG + "SELECT * FROM daily_videos"

DAILY_MEDIA_EXTREMES = LOG + """
SELECT date, count(*) AS n_videos,
    first(name ORDER BY n_requests DESC, name) AS top_name, max(n_requests) AS top_requests,
    first(name ORDER BY n_requests, name) AS bottom_name, min(n_requests) AS bottom_requests
FROM daily_videos GROUP BY date
"""
