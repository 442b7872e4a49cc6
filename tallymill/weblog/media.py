"""Video request reports. Videos are identified by file name, regardless of the directory in the request path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, expr, lit, pmod

from tallymill.functions.access_log import VIDEO_EXTENSION, media_name
from tallymill.operators.aggregates import count_by, count_extremes, merge_group_key
from tallymill.operators.columns import filter_without_pushdown, filter_not_null
from tallymill.operators.ranking import top_and_bottom, top_k
from tallymill.operators.reports import create_literal_table

DEFAULT_TOP_K = 12
# This many counters keep the frequent-items sketch error below 0.05% of the row count.
SKETCH_COUNTERS = 6_000


def media_requests(log: DataFrame, extension: str = VIDEO_EXTENSION) -> DataFrame:
    """Return host, date, request and name for requests containing the extension, regardless of HTTP status."""
    request = col("request")
    matching_requests = filter_without_pushdown(log, request.contains(extension))
    return matching_requests.select(
        "host", "date", "request", media_name(request, extension).alias("name")
    )


def media_request_counts(log: DataFrame, extension: str = VIDEO_EXTENSION) -> DataFrame:
    """Return n_requests per video name from a batch or streaming log."""
    return count_by(
        filter_not_null(media_requests(log, extension), "name"), ["name"], "n_requests"
    )


def media_top_bottom(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top and bottom k videos from per-video counts, as side, rank, name and n_requests."""
    return top_and_bottom(counts, "n_requests", "name", k)


def daily_media_counts(log: DataFrame, extension: str = VIDEO_EXTENSION) -> DataFrame:
    """Return n_requests per date and video name, excluding rows where either is null."""
    return count_by(
        filter_not_null(media_requests(log, extension), "date", "name"),
        ["date", "name"],
        "n_requests",
    )


def daily_media_extremes(log: DataFrame, extension: str = VIDEO_EXTENSION) -> DataFrame:
    """Return the distinct video count and the most and least requested video for each date."""
    extremes = count_extremes(
        daily_media_counts(log, extension), ["date"], "name", "n_requests"
    )
    return extremes.toDF(
        "date", "n_videos", "top_name", "top_requests", "bottom_name", "bottom_requests"
    )


def approx_top_media(
    log: DataFrame, k: int = DEFAULT_TOP_K, extension: str = VIDEO_EXTENSION
) -> DataFrame:
    """Estimate the top k videos with a fixed-size sketch, returning rank, name, estimated n_requests and n_total.

    The sketch reports only names whose counts exceed its error bound. If requests are so uniform that fewer than k
    qualify, the rest are rare enough to be estimated at one request each. The result is then padded with fallback
    names collected in the same pass: the minimum name from each of 2k hash buckets.
    """
    names = filter_not_null(media_requests(log, extension), "name").withColumn(
        "bucket", pmod(F.hash("name"), 2 * k)
    )
    n_counters = max(k, SKETCH_COUNTERS)
    buckets = range(2 * k)
    sketches = names.groupBy(merge_group_key()).agg(
        expr(f"approx_top_k_accumulate(name, {n_counters})").alias("sketch"),
        count("*").alias("n_requests"),
        array(
            *[expr(f"min(name) FILTER (WHERE bucket = {bucket})") for bucket in buckets]
        ).alias("spares"),
    )
    # Group by a constant so that a log without videos, which has no sketches to combine, yields no rows.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {k})"),
        F.sum("n_requests"),
        array_compact(array(*[expr(f"min(spares[{bucket}])") for bucket in buckets])),
    )
    _, heavy_hitters, n_total, fallback_names = merged.first() or (True, [], 0, [])
    estimates = dict.fromkeys(fallback_names, 1) | dict(heavy_hitters)
    counts = create_literal_table(
        log.sparkSession, estimates.items(), "name string, n_requests bigint"
    )
    total = lit(n_total).cast("bigint").alias("n_total")
    return top_k(counts, "n_requests", "name", k).select(
        "rank", "name", "n_requests", total
    )
