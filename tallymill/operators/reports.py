"""Helpers for building and reshaping small result tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as settings or model weights.

    Going through Arrow embeds the rows in the plan, so reading them does not start a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def reindex_by_keys(
    report: DataFrame,
    keys: Sequence[str],
    expected_keys: Iterable[Sequence],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Return exactly one row per expected key. Added rows have 0 in the ``zeros`` columns and null elsewhere."""
    keys_df = create_literal_table(
        report.sparkSession, expected_keys, report.select(*keys).schema
    )
    reindexed = keys_df.join(report, list(keys), "left").select(*report.columns)
    return reindexed.fillna(0, subset=list(zeros)) if zeros else reindexed


def pivot_splits(
    df: DataFrame, keys: Sequence[str], value_col: str, splits: Iterable[int]
) -> DataFrame:
    """Pivot one row per key and ``split`` into one row per key with columns split_1, split_2, ..."""
    columns = [
        F.max(when(col("split") == split, col(value_col))).alias(f"split_{split}")
        for split in splits
    ]
    return df.groupBy(*keys).agg(*columns)
