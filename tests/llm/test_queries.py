"""End-to-end tests for the named queries: parity with reference SQL, empty inputs and query plans."""

import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm import queries, queries_sql
from tallymill.llm.cli import main, named_queries
from tallymill.llm.corpus import SCHEMAS, read_corpus
from tallymill.llm.secret_scan import SecretFilter, scan_secrets
from tallymill.sources.tables import table_path
from tests.helpers import assert_same_rows
from tests.llm.made_up import make_edge_case_rows, write_corpus


@pytest.fixture(scope="module")
def mixed_dir(small_dir, tmp_path_factory):
    """Write the smallest sample corpus plus edge-case rows with unique, non-null IDs."""
    edge_case_rows = [
        row for row in dict(make_edge_case_rows()).items() if row[0] is not None
    ]
    documents, pages = (
        [
            tuple(row.values())
            for row in pq.read_table(table_path(small_dir, name)).to_pylist()
        ]
        for name in ("documents", "pages")
    )
    pages += [(page_id, None, html) for page_id, html in edge_case_rows] + [
        (8000, *pages[0][1:])
    ]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"),
        documents=documents + edge_case_rows,
        pages=pages,
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact duplicates", "archived pages", "near duplicates"],
)
def test_matches_reference_sql(spark, mixed_dir, query, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(mixed_dir, name)}'"
            )
        expected = connection.sql(sql).to_arrow_table()
    result = query(spark, mixed_dir)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(result.collect(), (row.values() for row in expected.to_pylist()))


@pytest.mark.parametrize("query", named_queries().values())
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_secret_scan_of_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        scan_secrets(
            read_corpus(spark, write_corpus(tmp_path), "documents"),
            SecretFilter(None, ()),
        ).collect()
        == []
    )


def test_licence_scan_avoids_python_udfs_and_normalises_text_once(
    spark, small_dir, capsys
):
    queries.document_licences(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("artefact") == 1


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["formatted_chats", small_dir, str(tmp_path / "chats")], spark)
    n_conversations = (
        read_corpus(spark, small_dir, "conversations")
        .select("conv_id")
        .distinct()
        .count()
    )
    assert spark.read.parquet(str(tmp_path / "chats")).count() == n_conversations
