"""Traffic reports by client host. A single proxy can skew the data, so all counts use map-side aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
)

from tallymill.functions.access_log import VIDEO_EXTENSION, media_name
from tallymill.functions.numbers import sum_or_zero
from tallymill.operators.aggregates import count_by
from tallymill.operators.columns import filter_not_null
from tallymill.operators.execution import materialise
from tallymill.operators.joins import join_lookup
from tallymill.operators.ranking import (
    assign_activity_cohorts,
    top_k_per_group,
    with_rank,
)
from tallymill.weblog.media import DEFAULT_TOP_K

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
LOG2_SKETCH_REGISTERS = 14


def host_traffic_ranking(log: DataFrame) -> DataFrame:
    """Rank hosts by request count, with active days, distinct requests and bytes. Undated lines are excluded."""
    host_stats = (
        filter_not_null(log, "host", "date")
        .groupBy("host")
        .agg(
            count("*").alias("n_requests"),
            count_distinct("date").alias("n_days"),
            count_distinct("request").alias("n_different_requests"),
            sum_or_zero("bytes").alias("total_bytes"),
        )
    )
    return with_rank(host_stats, [desc("n_requests"), "host"]).select(
        "host", "rank", *host_stats.columns[1:]
    )


def host_cohort_media(
    log: DataFrame,
    fraction: float = 0.1,
    k: int = DEFAULT_TOP_K,
    extension: str = VIDEO_EXTENSION,
) -> DataFrame:
    """Return the top k videos for the most active ('hot') and least active ('cool') fraction of hosts."""
    request = col("request")
    name = when(request.contains(extension), media_name(request, extension))
    requests = filter_not_null(log, "host", "request").withColumn("name", name)
    # Compute host activity and video counts in one scan by grouping non-video requests under a null name.
    counts = materialise(count_by(requests, ["host", "name"], "n_requests"))
    n_requests = F.sum("n_requests").alias("n_requests")
    cohorts = assign_activity_cohorts(
        counts.groupBy("host").agg(n_requests), "n_requests", "host", fraction
    )
    cohort_counts = join_lookup(
        counts.filter(isnotnull("name")), cohorts.select("host", "cohort"), ["host"]
    )
    totals = cohort_counts.groupBy("cohort", "name").agg(n_requests)
    top_videos = top_k_per_group(totals, ["cohort"], [desc("n_requests"), "name"], k)
    return top_videos.select("cohort", "rank", "name", "n_requests")


def approx_distinct_hosts(log: DataFrame) -> DataFrame:
    """Return request counts and approximate distinct host counts per date, per weekday and overall.

    One HyperLogLog sketch is built per date. The rollups are unions of those sketches.
    """
    daily_sketches = (
        filter_not_null(log, "host", "date")
        .groupBy("date")
        .agg(
            count("*").alias("n_requests"),
            hll_sketch_agg("host", LOG2_SKETCH_REGISTERS).alias("hosts"),
        )
    )
    periods = expr(
        "stack(3, 'date', string(date), 'weekday', string(dayofweek(date)), 'all', 'all') AS (level, period)"
    )
    return (
        daily_sketches.select(periods, "n_requests", "hosts")
        .groupBy("level", "period")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("n_hosts"),
        )
    )
