"""Validation and arithmetic for numeric columns and arrays."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, forall, from_json, lit


def is_finite(column: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Supports Parquet predicate pushdown."""
    # Spark orders NaN above positive infinity.
    return (column > -math.inf) & (column < math.inf)


def is_finite_vector(vector: Column, size: int) -> Column:
    """Check that the array has exactly ``size`` elements, all finite and non-null."""
    return (F.size(vector) == size) & forall(
        vector, lambda value: value.isNotNull() & is_finite(value)
    )


def dot_product(left: str, right: str, size: int) -> Column:
    """Compute the double-precision dot product of two array columns, unrolled to allow code generation."""
    return expr(
        " + ".join(
            f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(size)
        )
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
