"""Tests that streaming results match the equivalent batch query across incremental input, failures and restarts."""

import os
import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.classify.features import examples
from tallymill.classify.models import TrainingSet, score_rows
from tallymill.plans import streams, streams_sql, weblog_sql
from tallymill.sources.merged_tables import MergedTables
from tallymill.sources.tables import read_table, stream_table
from tallymill.streaming.ingest import AccessLogTable
from tallymill.streaming.ratings import MovieTopTags
from tallymill.streaming.scoring import ClassifierScores
from tests import made_up_tables
from tests.helpers import assert_matches_sql, remove_batch_commit, rows

MERGING_STREAMS = [
    (streams.stream_daily_request_counts, "access_log", weblog_sql.DAILY_TRAFFIC),
    (
        streams.stream_weekday_extremes,
        "access_log",
        weblog_sql.WEEKDAY_REQUEST_EXTREMES,
    ),
    (streams.stream_media_top_bottom, "access_log", weblog_sql.MEDIA_TOP_BOTTOM),
    (streams.stream_user_activity, "movie_ratings", streams_sql.USER_ACTIVITY),
    (streams.stream_latest_ratings, "movie_ratings", streams_sql.LATEST_RATINGS),
    (streams.stream_movie_top_tags, "movie_tags", streams_sql.MOVIE_TOP_TAGS),
    (streams.stream_rating_error, "rating_lines", streams_sql.RATING_DRIFT),
]


class OutOfOrderFileSource:
    """A data directory of edge-case tables, one of which is randomly ordered and delivered in three files.

    Each file's modification time is a month earlier than the previous file's, simulating a backfill.
    """

    def __init__(self, data_dir, name):
        tables = made_up_tables.generate_edge_case_tables()
        stream_rows = tables.pop(name)
        random.Random(0).shuffle(stream_rows)
        self._pieces = [stream_rows[i::3] for i in range(3)]
        self._name, self.path = name, str(data_dir)
        for table_name, table_rows in tables.items():
            made_up_tables.write_table(
                data_dir / f"{table_name}.parquet", table_name, table_rows
            )

    def deliver(self):
        chunk = self._pieces.pop()
        path = f"{self.path}/{self._name}.parquet/{len(self._pieces)}.parquet"
        made_up_tables.write_table(path, self._name, chunk)
        os.utime(path, (time.time() - (2 - len(self._pieces)) * 30 * 86_400,) * 2)


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    MERGING_STREAMS,
    ids=[case[0].__name__ for case in MERGING_STREAMS],
)
def test_merging_streams_recover_from_failures(
    spark, odd_dir, tmp_path, monkeypatch, query, table, sql
):
    source = OutOfOrderFileSource(tmp_path / "data", table)
    output_dir = tmp_path / "output"
    source.deliver()
    query(spark, source.path, str(output_dir))

    remove_batch_commit(output_dir, 0)
    source.deliver()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(MergedTables, "_write")
        query(spark, source.path, str(output_dir))

    source.deliver()
    assert_matches_sql(query(spark, source.path, str(output_dir)), odd_dir, sql)


def test_rejects_table_out_of_sync_with_checkpoint(spark, tmp_path):
    source = OutOfOrderFileSource(tmp_path / "data", "movie_ratings")
    output_dir = tmp_path / "output"
    source.deliver()
    (output_dir / "table" / "v00000000-00000007").mkdir(parents=True)
    with pytest.raises(StreamingQueryException, match="at batch 0, but its table at 7"):
        streams.stream_latest_ratings(spark, source.path, str(output_dir))


def test_small_state_uses_few_partitions_and_preserves_session_conf(
    spark, odd_dir, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "500")
    streams.stream_daily_request_counts(spark, odd_dir, str(tmp_path))
    assert len(list((tmp_path / "progress" / "state" / "0").glob("[0-9]*"))) == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_parsed_lines_are_appended_exactly_once(spark, odd_dir, tmp_path):
    source = OutOfOrderFileSource(tmp_path / "data", "access_log")
    output_dir = tmp_path / "output"
    source.deliver()
    streams.stream_parse_access_log(spark, source.path, str(output_dir))
    remove_batch_commit(output_dir, 0)
    source.deliver()
    source.deliver()

    parsed_df = streams.stream_parse_access_log(spark, source.path, str(output_dir))
    assert_matches_sql(parsed_df, odd_dir, weblog_sql.DATED_REQUESTS)
    null_date_sql = (
        weblog_sql.LOG + "SELECT file_name, line FROM log WHERE date IS NULL"
    )
    assert_matches_sql(
        AccessLogTable(spark, str(output_dir)).quarantine(), odd_dir, null_date_sql
    )
    assert (output_dir / "table" / "outcome=accepted" / "date=1995-07-02").is_dir()


def test_scoring_reuses_saved_model_after_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    source = OutOfOrderFileSource(tmp_path / "data", "challenge_test")
    output_dir = tmp_path / "output"
    source.deliver()
    streams.stream_classifier_scores(spark, source.path, str(output_dir))
    remove_batch_commit(output_dir, 0)
    source.deliver()
    source.deliver()
    monkeypatch.delattr(TrainingSet, "fit")
    scored_rows = streams.stream_classifier_scores(
        spark, source.path, str(output_dir)
    ).collect()

    test_df = read_table(spark, odd_dir, "challenge_test")
    has_null_features = {row.row_id: None in row[1:-1] for row in test_df.collect()}
    assert sorted(row.row_id for row in scored_rows) == sorted(has_null_features)
    assert all(
        (row.score is None) == (row.prediction is None) == has_null_features[row.row_id]
        for row in scored_rows
    )
    batch_scores = score_rows(
        ClassifierScores(spark, str(output_dir), test_df).model, examples(test_df)
    ).collect()
    stream_scores = {row.row_id: row[1:] for row in scored_rows}
    assert all(
        stream_scores[row.row_id] == pytest.approx((row.score, row.prediction))
        for row in batch_scores
    )


def test_running_stream_writes_only_changed_movies(spark, tmp_path):
    def write_tag_file(file_index, movie_tags):
        path = tmp_path / "movie_tags.parquet" / f"{file_index}.parquet"
        made_up_tables.write_table(
            path.with_name("_arriving"),
            "movie_tags",
            [(None, *pair, None) for pair in movie_tags],
        )
        path.with_name("_arriving").rename(path)

    write_tag_file(0, [(1, "b"), (1, "b"), (1, "a"), (2, "c")])
    table = MovieTopTags(spark, str(tmp_path / "output"))
    query = table.start(
        stream_table(spark, str(tmp_path), "movie_tags"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert rows(table.read()) == [(1, 3, "b", 2), (2, 1, "c", 1)]
        write_tag_file(1, [(1, "a")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(table.read()) == [(1, 4, "a", 2), (2, 1, "c", 1)]
    assert rows(
        spark.read.parquet(str(tmp_path / "output/table/v00000001-00000001/rows"))
    ) == [(1, 4, "a", 2)]
