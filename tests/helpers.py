"""Test helpers for comparing DataFrames, measuring shuffles and simulating streaming failures."""

import math
from contextlib import suppress
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.sources.tables import SCHEMAS, table_path


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return _to_tuples(run_sql(data_dir, sql))


def rows(df):
    """Collect a DataFrame as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def generate_labelled_examples(spark, n_rows, scale="1"):
    """Generate two partitions of examples with 4 five-valued features and a noisy label based on the first two."""
    feature_exprs = ", ".join(
        f"(pmod(hash(id, {i}), 5) - 2) * {scale}" for i in range(4)
    )
    features_df = spark.range(n_rows, numPartitions=2).selectExpr(
        "id AS row_id", f"array({feature_exprs}) AS features"
    )
    return features_df.selectExpr(
        "*", "int(features[0] - features[1] + hash(row_id) / 2e9 > 0) AS label"
    )


def get_shuffle_write_bytes(spark):
    """Return the session's cumulative shuffle write in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each shuffle file currently on disk, keyed by path."""
    sizes = {}
    for local_dir in (
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def sort_rows(tuples):
    return sorted(
        tuples,
        key=lambda row: [
            f"{cell:.8g}" if isinstance(cell, float) else repr(cell) for cell in row
        ],
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sort_rows(map(tuple, actual))
    expected = sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(_to_tuples(df.toArrow()), _to_tuples(expected))


def remove_batch_commit(output_dir, batch_id):
    """Delete a commit log entry to simulate a crash between writing a batch and committing it to the checkpoint."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output_dir / "progress" / "commits" / name).unlink()


def _to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
