"""Tests for reading files, publishing results and merging stored tables. All file contents are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tallymill.operators import execution
from tallymill.operators.reports import create_literal_table
from tallymill.sources import merged_tables
from tallymill.sources.csv_files import scan_csv_header, scan_csv_inferred
from tallymill.sources.folders import Folder, AtomicDirectory
from tallymill.sources.merged_tables import MergedTables, MergeSpec
from tallymill.sources.outputs import JobOutput, publish
from tests.helpers import assert_same_rows, rows

COUNTS_RULE = MergeSpec(
    "key int, n bigint",
    ["key"],
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
)


def test_reads_csv_with_and_without_header(spark, tmp_path):
    (tmp_path / "tags.csv").write_text('movieId,tag\n007,"say ""hi"", ok"\n')
    (tmp_path / "bits.csv").write_text("1,0.5,x\n-1,2,y\n")
    assert scan_csv_header(spark, f"{tmp_path}/tags.csv").first().asDict() == {
        "movieId": "007",
        "tag": 'say "hi", ok',
    }
    inferred_df = scan_csv_inferred(spark, f"{tmp_path}/bits.csv")
    assert inferred_df.dtypes == [("_c0", "int"), ("_c1", "double"), ("_c2", "string")]


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(Exception, match="gave up"):
        publish(
            spark.range(1).filter(raise_error("gave up").isNull()),
            str(tmp_path / "table"),
        )
    assert list(tmp_path.iterdir()) == []


def test_existing_directories_are_not_overwritten_or_removed(spark, tmp_path):
    path = str(tmp_path / "table")
    publish(spark.range(2), path)
    with pytest.raises(FileExistsError):
        publish(spark.range(5), path)
    with pytest.raises(PermissionError):
        AtomicDirectory(spark, path).remove()
    assert rows(spark.read.parquet(path)) == [(0,), (1,)]


def test_job_output_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    output_dir = str(tmp_path / "output")
    input_path.write_text("a")
    JobOutput(spark, output_dir, [str(input_path)], 1).table(
        "t", lambda: spark.range(2)
    )
    assert (
        JobOutput(spark, output_dir, [str(input_path)], 1)
        .table("t", pytest.fail)
        .count()
        == 2
    )
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        JobOutput(spark, output_dir, [str(input_path)], 2)
    input_path.write_text("ab")
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        JobOutput(spark, output_dir, [str(input_path)], 1)


def test_merged_tables_compact_and_remove_only_their_own_directories(
    spark, tmp_path, monkeypatch
):
    def merge_and_verify(tables, version):
        tables.merge(
            version,
            {
                "counts": create_literal_table(
                    spark, [(-1, 1), (-1, 1), (version, 5)], COUNTS_RULE.schema
                )
            },
        )
        expected = [(-1, 2 * version + 2), *[(key, 5) for key in range(version + 1)]]
        assert_same_rows(tables.read("counts").collect(), expected)

    monkeypatch.setattr(merged_tables, "FOLDERS_PER_MERGE", 2)
    monkeypatch.setattr(merged_tables, "RETENTION_SECONDS", 0)
    previous_run, current_run = (
        MergedTables(spark, str(tmp_path), {"counts": COUNTS_RULE}) for _ in range(2)
    )
    assert rows(previous_run.read("counts")) == []
    merge_and_verify(previous_run, 0)
    for version in range(1, 7):
        merge_and_verify(current_run, version)

    dir_names = sorted(path.name for path in tmp_path.iterdir())
    assert dir_names == [
        "v00000000-00000000",
        "v00000000-00000003",
        "v00000004-00000005",
        "v00000006-00000006",
    ]
    assert current_run.superseded() == [f"file:{tmp_path}/{dir_names[0]}"]
    with pytest.raises(FileExistsError, match="stored already"):
        merge_and_verify(current_run, 5)


def test_writer_lists_existing_versions_only_once(spark, tmp_path, monkeypatch):
    tables = MergedTables(spark, str(tmp_path), {"counts": COUNTS_RULE})
    changes_df = create_literal_table(spark, [(1, 1)], COUNTS_RULE.schema)
    tables.merge(0, {"counts": changes_df})
    monkeypatch.delattr(Folder, "names")
    tables.merge(tables.next_version(), {"counts": changes_df})
    assert rows(tables.read("counts", refresh=False)) == [(1, 2)]


class UnconfiguredSession:
    """SparkSession stub with no checkpoint directory, a state the shared test session cannot reproduce."""

    def __init__(self, master, settings):
        self.sparkContext = self
        self.master = master
        self.conf = settings
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, checkpoint_dir):
        self.folder = checkpoint_dir


def test_cluster_requires_configured_checkpoint_dir(tmp_path, monkeypatch):
    assert (
        execution.get_checkpoint_dir(
            UnconfiguredSession("yarn", {"spark.checkpoint.dir": "hdfs:/c"})
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(UnconfiguredSession("yarn", {}))
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert execution.get_checkpoint_dir(UnconfiguredSession("local[2]", {})).startswith(
        str(tmp_path)
    )
