"""Corpus table schemas, and the column expressions and helpers shared by corpus operators."""

import functools
import string
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    pmod,
    shiftright,
    translate,
    unhex,
    when,
    xxhash64,
)

from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.operators.joins import can_broadcast, estimate_size_bytes
from tallymill.session import temporary_settings
from tallymill.sources.tables import table_path

Operator = TypeVar("Operator", bound=Callable)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's default batch sizes suit small rows. With documents they use about 200 MB per task, mostly off-heap.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}

# Maximum size of the ``join_with_prefilter`` bitmap, in 64-bit words.
_BITMAP_WORDS = 2**20


def in_small_batches(operator: Operator) -> Operator:
    """Decorate a DataFrame operator so that the Spark jobs it triggers run with ``TEXT_SETTINGS``."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs):
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        with temporary_settings(df.sparkSession, TEXT_SETTINGS):
            return operator(*args, **kwargs)

    return wrapper


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def or_empty(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, preserving the column name."""
    return coalesce(col(name), lit("")).alias(name)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # For pure ASCII, ``lower`` gives the same result as ``translate`` and is many times faster.
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a compact key from the ID and a hash of the text, for joining results back to documents.

    Unlike the ID alone, the key is never null and distinguishes different texts that share an ID.
    """
    hex_parts = [
        lpad(F.hex(value), 16, "0") for value in (col("doc_id"), xxhash64(or_empty()))
    ]
    return unhex(concat_ws("", *hex_parts)).alias("row_key")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough, to avoid shuffling
    the texts it is joined to. Larger tables fall back to a shuffle join."""
    lookup_df = materialise(df)
    return (
        broadcast(lookup_df)
        if can_broadcast(estimate_size_bytes(lookup_df))
        else lookup_df
    )


def join_with_prefilter(
    texts: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner-join texts to a narrow, materialized lookup table that matches only some of them.

    If the table is too large to broadcast, a bitmap of its hashed keys is broadcast instead to filter out most
    unmatched texts before the shuffle.
    """
    if can_broadcast(estimate_size_bytes(lookup_df)):
        return texts.join(broadcast(lookup_df), join_key)
    word_index = pmod(shiftright(xxhash64(join_key), 6), lit(_BITMAP_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{join_key}`) & 63))")
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        bit_mask.bitwiseAND(col("_bits")) != 0
    )
    return texts.join(broadcast(bitmap), might_match, "left_semi").join(
        lookup_df.hint("shuffle_hash"), join_key
    )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back on its grouping key. Spark's skew join optimization applies
    only if both sides come directly from an exchange, so the aggregate needs its own.
    """
    return aggregated_df.hint("rebalance")


@in_small_batches
def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose ``row_key`` appears in ``rejected``, preserving all columns."""
    rejected_keys = materialize_lookup(rejected.select("row_key").distinct())
    return docs.join(rejected_keys, row_key() == rejected_keys["row_key"], "left_anti")


def checkpoint_to_parquet(df: DataFrame, name: str) -> DataFrame:
    """Truncate the lineage of a DataFrame with large rows by writing it to Parquet in the shared directory."""
    path = new_checkpoint_path(df.sparkSession, name)
    df.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_local_path(location: str) -> str | None:
    """Return the local filesystem path for a location, or None for remote storage such as HDFS."""
    if location.startswith("file:"):
        return "/" + location.removeprefix("file:").lstrip("/")
    return None if "://" in location else location
