import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tallymill.llm.exact_dedup import DuplicateIndex, drop_exact_duplicates
from tests.helpers import sort_rows, rows
from tests.llm.made_up import DOCS_SCHEMA, make_edge_case_rows, add_conflicting_columns

INITIAL_BATCH = [
    (1, "Same text"),
    (7, "same TEXT"),
    (2, "Élan"),
    (3, "élan"),
    (4, "ÉLAN"),
    (5, "same text "),
    *make_edge_case_rows(),
]
INCREMENTAL_BATCH = [
    (8, "SAME TEXT"),
    (0, "élan"),
    (6, "some text"),
    (10, "Some text"),
    (11, "new"),
]


class CollidingIndex(DuplicateIndex):
    """Index that forces hash collisions by using the text length as the digest."""

    def digest(self, text):
        return length(text).cast("string")


def deliver(path, documents):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(
            list(map(list, zip(*documents, strict=True))), names=["doc_id", "text"]
        ),
        path,
    )


def compute_expected_decisions(documents):
    groups = {}
    for doc_id, text in documents:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id or 0))
        for ids in groups.values()
    ]
    return sort_rows(
        (member_id, ids[-1], len(ids), rank == len(ids))
        for ids in sorted_groups
        for rank, member_id in enumerate(ids, 1)
    )


def collect_decisions(result):
    return rows(result.select("doc_id", "keep_id", "group_size", "kept"))


@pytest.mark.parametrize("kind", [DuplicateIndex, CollidingIndex])
def test_state_persists_across_restarts_and_late_files(
    spark, tmp_path, monkeypatch, kind
):
    source = tmp_path / "new arrivals"
    index = kind(spark, str(source), str(tmp_path / "index"))
    deliver(source / "b.parquet", INITIAL_BATCH)
    assert collect_decisions(index.catch_up()) == compute_expected_decisions(
        INITIAL_BATCH
    )

    deliver(source / "a.parquet", INCREMENTAL_BATCH)
    os.utime(source / "a.parquet", (1e9, 1e9))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(DuplicateIndex, "_check_hits")
        index.catch_up()
    assert collect_decisions(index.catch_up()) == compute_expected_decisions(
        INITIAL_BATCH + INCREMENTAL_BATCH
    )
    assert list((tmp_path / "index/state/state").rglob("*.changelog"))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = add_conflicting_columns(spark.createDataFrame(INITIAL_BATCH, DOCS_SCHEMA))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id")) == sort_rows(
        row[:1] for row in compute_expected_decisions(INITIAL_BATCH) if row[3]
    )


def test_streams_source_files_directly_only_for_unfiltered_tables(spark, tmp_path):
    deliver(tmp_path / "docs/a.parquet", INITIAL_BATCH)
    deliver(tmp_path / "docs/b.parquet", INCREMENTAL_BATCH)
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert set(drop_exact_duplicates(docs).inputFiles()) == set(docs.inputFiles())
    assert rows(drop_exact_duplicates(docs.filter("doc_id in (1, 7)"))) == [
        (7, "same TEXT")
    ]
