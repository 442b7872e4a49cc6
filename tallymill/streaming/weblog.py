"""Streaming traffic reports over access logs. Running counts are kept in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tallymill.operators.execution import cached
from tallymill.sources.merged_tables import MergedTables, MergeSpec
from tallymill.streaming.live_tables import UpsertTable
from tallymill.weblog import media, traffic
from tallymill.weblog.parsing import parse_access_log, parse_lines_containing

# Candidates stored per ranking. The surplus replaces videos that leave the bottom k over many micro-batches.
CANDIDATE_BUFFER_SIZE = 500


class DailyTraffic(UpsertTable):
    """Daily request count and bytes served. The state store holds one row per date."""

    schema = "date date, day_of_week int, n_requests bigint, total_bytes bigint"
    output_mode = "complete"
    state_partitions = 4

    def transform(self, stream: DataFrame) -> DataFrame:
        return traffic.daily_traffic(parse_access_log(stream))


class WeekdayExtremes(DailyTraffic):
    """Maximum and minimum daily request count per weekday.

    Recomputed from the daily counts after each micro-batch, so an early partial count for a day
    does not persist as a stale minimum.
    """

    schema = "day_of_week int, max_count bigint, min_count bigint"

    def summarise(self, batch_df: DataFrame) -> DataFrame:
        return traffic.weekday_request_extremes(batch_df)


class MediaTopBottom(UpsertTable):
    """The most and least requested videos by cumulative count. Each micro-batch emits only updated counts.

    Counts never decrease, so both rankings can be updated incrementally from the changed rows and a candidate
    buffer. A full scan is needed only when too few bottom-k candidates remain in the buffer.
    """

    schema = "name string, n_requests bigint"
    keys = ("name",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        merge_spec = MergeSpec(
            f"side string, rank int, {self.schema}", ["side", "rank"]
        )
        self._lists = MergedTables(spark, f"{folder}/lists", {"rows": merge_spec})

    def transform(self, stream: DataFrame) -> DataFrame:
        return media.media_request_counts(parse_lines_containing(stream))

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("name").agg(F.max("n_requests").alias("n_requests"))

    def read(self) -> DataFrame:
        return self._lists.read("rows").filter(col("rank") <= media.DEFAULT_TOP_K)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            super()._store_batch(batch_df, batch_id)
            if self._lists.next_version() != batch_id:
                self._lists.refresh()
            if self._lists.next_version() == batch_id:
                self._lists.replace(batch_id, {"rows": self._renewed_lists(batch_df)})

    def _renewed_lists(self, updates: DataFrame) -> DataFrame:
        candidates = self._lists.read("rows", refresh=False)
        rankings = media.media_top_bottom(
            self.merge(updates.union(candidates.select(*updates.columns))),
            CANDIDATE_BUFFER_SIZE,
        )
        is_top = col("side") == "top"
        sort_key = struct("n_requests", "name")
        n_top, cutoff = candidates.agg(
            count_if(is_top), F.max(when(~is_top, sort_key))
        ).first()
        if n_top < CANDIDATE_BUFFER_SIZE:
            return rankings
        # Videos neither buffered nor updated still sort after the previous bottom cutoff, so ranks up to it are exact.
        is_within_cutoff = sort_key <= struct(
            lit(cutoff.n_requests).cast("bigint"), lit(cutoff.name)
        )
        if rankings.filter(~is_top & is_within_cutoff).count() < media.DEFAULT_TOP_K:
            return media.media_top_bottom(
                self._store.read("rows", refresh=False), CANDIDATE_BUFFER_SIZE
            )
        return rankings.filter(is_top | is_within_cutoff)
