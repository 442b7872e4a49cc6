"""Row-level transformations: casting, value mapping and filtering."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, when


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns. Values that cannot be cast become null, even in ANSI mode."""
    return df.withColumns(
        {name: col(name).try_cast(data_type) for name, data_type in types.items()}
    )


def remap_values(
    df: DataFrame, column: str, mapping: Mapping[object, object]
) -> DataFrame:
    """Replace values in a column using ``mapping``. Unmapped values and nulls are left unchanged."""
    return df.replace(dict(mapping), subset=[column])


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns, such as parsed fields, without predicate pushdown.

    Catalyst pushes a plain ``where`` below the projection by inlining the column expressions, so each
    row would be parsed at least twice. Exploding an array of zero or one elements keeps the same rows and
    stays above the projection.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given computed columns."""
    return filter_without_pushdown(
        df, expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
    )
