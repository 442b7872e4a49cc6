"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. Every stage except the last preserves the document schema. Null, empty and duplicate
rows are handled as documented by the stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.corpus import TEXT_SETTINGS, read_corpus
from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.exact_dedup import drop_exact_duplicates
from tallymill.llm.jaccard_join import drop_near_duplicates
from tallymill.llm.language import filter_by_language_score, train_languages
from tallymill.llm.packing import pack_documents
from tallymill.operators.execution import new_checkpoint_path
from tallymill.session import build_session
from tallymill.sources.outputs import JobOutput
from tallymill.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot classify."""
    return filter_by_language_score(docs, train_languages(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus's benchmark table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes a Parquet table under ``output``, which the next stage reads. An interrupted run
    resumes after its last completed stage.
    """
    input_paths = [table_path(sf_dir, name) for name in ("documents", "benchmark")]
    job_output = JobOutput(
        spark,
        output or new_checkpoint_path(spark, "corpus"),
        input_paths,
        [name for name, _ in STAGES],
    )
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = job_output.table(
            name, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output",
        help="folder for each stage's table; give it again to resume after a stop",
    )
    arguments = parser.parse_args()
    run(
        build_session("tallymill corpus pipeline", TEXT_SETTINGS),
        arguments.corpus,
        arguments.output,
    )
