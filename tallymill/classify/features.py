"""Convert wide tables or CSV lines to examples with ``row_id``, a ``features`` array and a 0/1 ``label``.

A wide table has ``row_id`` first, then the feature columns in order, and the label last.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    exists,
    expr,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    when,
    xxhash64,
)

from tallymill.functions.numbers import array_literal, is_finite
from tallymill.operators.aggregates import count_by
from tallymill.operators.columns import remap_values, filter_without_pushdown
from tallymill.operators.reports import reindex_by_keys
from tallymill.sources.deliveries import parse_challenge_lines
from tallymill.sources.inputs import is_table
from tallymill.sources.tables import N_FEATURES
from tallymill.sources.text_files import read_lines

# Source labels are -1 and 1, but the classifiers expect 0 and 1.
LABEL_MAPPING = {-1: 0}

_PATTERN_WIDTH = 8


def feature_columns(wide_df: DataFrame) -> list[str]:
    return [name for name in wide_df.columns[:-1] if name != "row_id"]


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the columns into an array, in order. A single SQL expression avoids hundreds of JVM calls."""
    return expr(f"array({', '.join(f'`{name}`' for name in columns)})")


def remap_label(wide_df: DataFrame) -> DataFrame:
    """Rename the last column to ``label`` and map -1 to 0. Other values and nulls are unchanged."""
    return remap_values(
        wide_df.withColumnRenamed(wide_df.columns[-1], "label"), "label", LABEL_MAPPING
    )


def assemble_features(wide_df: DataFrame) -> DataFrame:
    """Return row_id, features and the remapped label for rows with no null features. Labels are not validated."""
    columns = feature_columns(wide_df)
    assembled_df = wide_df.dropna(subset=columns).select(
        "row_id", feature_array(columns).alias("features"), wide_df.columns[-1]
    )
    return remap_label(assembled_df)


def count_incomplete(wide_df: DataFrame) -> int:
    """Count the rows with a null feature, which ``assemble_features`` drops."""
    return wide_df.filter(
        exists(feature_array(feature_columns(wide_df)), isnull)
    ).count()


def filter_valid_rows(wide_df: DataFrame) -> DataFrame:
    """Return wide rows with no null features and a label of -1, 0 or 1, remapping the label to 0/1."""
    return remap_label(
        _filter_valid_labels(wide_df).dropna(subset=feature_columns(wide_df))
    )


def examples(wide_df: DataFrame) -> DataFrame:
    """Convert the valid rows of a wide table to examples."""
    return assemble_features(_filter_valid_labels(wide_df))


def _filter_valid_labels(wide_df: DataFrame) -> DataFrame:
    return wide_df.filter(col(wide_df.columns[-1]).isin(-1, 0, 1))


def parse_examples(lines_df: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Parse the valid lines of headerless CSV files into examples, including the source file name.

    Lines have no id, so row_id is a hash of the text. It is independent of input splits, and
    duplicate lines are assigned to the same sample and fold.
    """
    parsed_df = parse_challenge_lines(lines_df, n_features)
    all_finite = is_finite(array_min("features")) & is_finite(array_max("features"))
    row_id = xxhash64("line").alias("row_id")
    return filter_without_pushdown(parsed_df, all_finite).select(
        "file_name", row_id, "features", "label"
    )


class LoadedExamples(NamedTuple):
    """An input's valid examples, its row count before filtering, and its feature count."""

    examples: DataFrame
    n_rows: int
    n_features: int


def load_examples(
    spark: SparkSession, path: str, n_features: int | None = None
) -> LoadedExamples:
    """Read a wide table, or headerless CSV files whose last field is the label.

    For CSV, ``n_features`` is inferred from the most common field count if omitted. Mismatched lines are dropped.
    """
    if is_table(spark, path):
        wide_df = _restore_column_order(spark.read.parquet(path))
        return LoadedExamples(
            examples(wide_df), wide_df.count(), len(feature_columns(wide_df))
        )
    n_commas = octet_length("line") - octet_length(replace("line", lit(",")))
    width_counts = dict(
        read_lines(spark, path, spread=False)
        .filter(col("line") != "")
        .groupBy(n_commas)
        .count()
        .collect()
    )
    n_features = n_features or max(
        sorted(width_counts.keys() - {0}), key=width_counts.get, default=N_FEATURES
    )
    valid_df = parse_examples(
        read_lines(spark, path).filter(n_commas == n_features), n_features
    )
    return LoadedExamples(valid_df, sum(width_counts.values()), n_features)


def _restore_column_order(wide_df: DataFrame) -> DataFrame:
    """Restore the numeric order of columns c0, c1, etc., since Spark moves partition columns to the end."""
    numbered_cols = sorted(
        (name for name in wide_df.columns if re.fullmatch(r"c\d+", name)),
        key=lambda name: int(name[1:]),
    )
    last_is_data_col = not any(
        f"/{wide_df.columns[-1]}=" in file for file in wide_df.inputFiles()[:1]
    )
    return (
        wide_df
        if last_is_data_col or not numbered_cols
        else wide_df.select("row_id", *numbered_cols)
    )


def value_counts(
    wide_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return column_name, value and n_rows for many low-cardinality columns in a single pass.

    The counts are partial: a (column, value) pair may span several rows, which the caller must sum. Grouping
    by eight columns at a time needs an eighth of the hash lookups of counting individual values.
    """
    column_groups = [
        columns[start : start + _PATTERN_WIDTH]
        for start in range(0, len(columns), _PATTERN_WIDTH)
    ]
    packed_df = wide_df.select(
        *by, array(*map(feature_array, column_groups)).alias("runs")
    )
    patterns_df = packed_df.select(
        *by, posexplode_outer("runs").alias("run", "pattern")
    )
    counts_df = count_by(patterns_df, patterns_df.columns).select(
        "*", posexplode_outer("pattern").alias("offset", "value")
    )
    column_name = array_literal(column_groups, "array<string>")[col("run")][
        col("offset")
    ]
    return counts_df.select(*by, column_name.alias("column_name"), "value", "n_rows")


def quality_report(wide_df: DataFrame) -> DataFrame:
    """Count the -1, 0, 1, null and other values in each raw feature and label column."""
    columns = [name for name in wide_df.columns if name != "row_id"]
    value = col("value")
    conditions = {
        "n_minus": value == -1,
        "n_zero": value == 0,
        "n_plus": value == 1,
        "n_null": value.isNull(),
        "n_other": ~value.isin(-1, 0, 1),
    }
    count_exprs = [
        F.sum(when(condition, col("n_rows"))).alias(name)
        for name, condition in conditions.items()
    ]
    report_df = value_counts(wide_df, columns).groupBy("column_name").agg(*count_exprs)
    return reindex_by_keys(
        report_df,
        ["column_name"],
        [(name,) for name in columns],
        zeros=list(conditions),
    )
