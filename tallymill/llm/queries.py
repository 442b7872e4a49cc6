"""Named queries that run the corpus operators over whole tables. Each takes (spark, data_dir)."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    crc32,
    length,
    lit,
    lpad,
    sha2,
    size,
    substring,
    translate,
    when,
)

from tallymill.llm.chat import format_chats
from tallymill.llm.corpus import read_corpus
from tallymill.llm.decontamination import flag_contaminated
from tallymill.llm.exact_dedup import DuplicateIndex
from tallymill.llm.jaccard_join import similar_components
from tallymill.llm.language import identify_languages, train_languages
from tallymill.llm.licences import scan_licences
from tallymill.llm.packing import pack_documents
from tallymill.llm.suffix_dedup import remove_repeated_spans
from tallymill.llm.web_archives import (
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from tallymill.operators.execution import new_checkpoint_path, materialise
from tallymill.sources.tables import table_path


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(read_corpus(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return each document's removal counts and remaining text digest."""
    cleaned = remove_repeated_spans(read_corpus(spark, data_dir, "documents"))
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document retained from it."""
    index = DuplicateIndex(
        spark,
        table_path(data_dir, "documents"),
        new_checkpoint_path(spark, "duplicates"),
    )
    return index.catch_up().select(
        "doc_id", "keep_id", "group_size", "kept", col("digest").alias("text_sha256")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying the minimum-cost repairs that make its role sequence valid."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages with deduplicated payloads, then read them back and return one row per page."""
    archives = write_archives(
        read_corpus(spark, data_dir, "pages"), new_checkpoint_path(spark, "archives")
    )
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records = read_records(read_index(archives)).withColumns(payload_cols)
    records = materialise(
        records.select(
            "page_id", "record_id", "record_type", "refers_to", *payload_cols
        )
    )
    return resolve_revisits(records, ["page_id", *payload_cols]).select(
        "page_id",
        "original.payload_bytes",
        _hex_to_base32(col("original.sha1")).alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32, mapping every 10 hex digits to 8 Base32 characters."""
    digits = concat(
        *[
            lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
            for start in (1, 11, 21, 31)
        ]
    )
    return translate(
        digits,
        string.digits + string.ascii_uppercase[:22],
        string.ascii_uppercase + "234567",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds 13 words of a benchmark item, with up to two of them changed."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licence texts and notices in each document and report the most restrictive family."""
    return scan_licences(read_corpus(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with five-word shingle Jaccard similarity >= 0.75."""
    return similar_components(read_corpus(spark, data_dir, "documents")).drop("row_key")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )
