"""Compression-based language identification: predict the language whose byte n-gram model best compresses a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright, when

from tallymill.llm.batches import SLICE_BYTES, byte_view, slice_batches
from tallymill.llm.context_tree import (
    MAX_ORDER,
    Level,
    byte_ngrams,
    code_lengths,
    build_tree,
    add_pruned_level,
)
from tallymill.llm.corpus import in_small_batches, or_empty, row_key, without_rows
from tallymill.operators.arrays import run_starts
from tallymill.operators.execution import materialise
from tallymill.operators.ranking import with_rank

UNDETERMINED = "und"

# A task flushes its partial counts once it has buffered more than this many n-grams.
_MAX_BUFFERED_NGRAMS = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with one static context tree per language."""

    order: int
    trees: dict[str, list[Level]]


@in_small_batches
def train_languages(
    labelled: DataFrame, order: int = 3, max_entries: int | None = None
) -> LanguageModel:
    """Train a byte n-gram model per language on all (``text``, ``lang``) rows, using ``order`` bytes of context.

    Tasks emit only their counts, which are not pruned by default. Rows with a null language or with null or empty
    text are ignored. Duplicate rows are counted each time.

    The model is broadcast. To reduce its size, ``max_entries`` limits the highest-order n-grams across all languages.
    Above that limit, each language's most frequent n-grams are selected round-robin. Lower-order contexts and
    context weights are still computed from the full counts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                batch_counts = np.array(
                    np.unique(byte_ngrams(*byte_view(texts), order), return_counts=True)
                )
                buffers[lang] = (
                    _merge_counts(buffers[lang], batch_counts)
                    if lang in buffers
                    else batch_counts
                )
            if (
                sum(buffer.shape[1] for buffer in buffers.values())
                > _MAX_BUFFERED_NGRAMS
            ):
                yield from _flush_counts(buffers)
        yield from _flush_counts(buffers)

    valid = labelled.select("lang", "text").where(
        col("lang").isNotNull() & (col("text") != "")
    )
    partial_counts = valid.mapInArrow(count_ngrams, "lang string, gram long, n long")
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    if max_entries is not None:
        counts = materialise(counts)
        if counts.count() > max_entries:
            return LanguageModel(order, _build_pruned_trees(counts, order, max_entries))
    return LanguageModel(order, _build_full_trees(counts, order))


def _build_full_trees(counts: DataFrame, order: int) -> dict[str, list[Level]]:
    entries = counts.select("lang", "gram", "n").toArrow()
    languages = sorted(entries["lang"].unique().to_pylist())
    return {
        lang: build_tree(*_columns_for_language(entries, lang), order)
        for lang in languages
    }


def _build_pruned_trees(
    counts: DataFrame, order: int, max_entries: int
) -> dict[str, list[Level]]:
    backoff_ngram = col("gram").bitwiseAND(256**order - 1).alias("gram")
    backoff_trees = _build_full_trees(
        counts.groupBy("lang", backoff_ngram).agg(F.sum("n").alias("n")), order - 1
    )
    context_weight = F.sum(col("n") + 1).over(
        Window.partitionBy("lang", shiftright("gram", 8))
    )
    ranked = with_rank(
        counts.withColumn("weight", context_weight), [desc("n"), "gram"], by=["lang"]
    )
    round_robin = with_rank(
        ranked.drop("n_ranked").withColumnRenamed("rank", "turn"), ["turn", "lang"]
    )
    top_ngrams = (
        round_robin.where(col("rank") <= max_entries)
        .select("lang", "gram", "n", "weight")
        .toArrow()
        .sort_by("gram")
    )
    return {
        lang: add_pruned_level(levels, *_columns_for_language(top_ngrams, lang))
        for lang, levels in backoff_trees.items()
    }


def _columns_for_language(entries: pa.Table, lang: str) -> list[np.ndarray]:
    lang_entries = entries.filter(pc.equal(entries["lang"], lang)).drop_columns("lang")
    return [column.to_numpy() for column in lang_entries.columns]


def _merge_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum two count arrays by n-gram. Each holds sorted n-grams in row 0 and their counts in row 1."""
    ngrams, counts = np.hstack([left, right])
    order = np.argsort(ngrams, kind="stable")
    starts = run_starts(ngrams[order])
    return np.array([ngrams[order[starts]], np.add.reduceat(counts[order], starts)])


def _flush_counts(buffers: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while buffers:
        lang, (ngrams, counts) = buffers.popitem()
        yield pa.record_batch(
            {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each (``doc_id``, ``text``) row without a shuffle.

    Returns doc_id, row_key, lang_pred, score and bits_per_byte.

    The prediction is the language with the shortest code length for the full text, with ties broken alphabetically.
    The score is that language's likelihood, normalised over all languages. A text that is null or has no letters
    gets 'und' with score 0, as does every text if the model is empty.
    """
    languages, order = list(model.trees), model.order
    trees_bc = docs.sparkSession.sparkContext.broadcast(
        [list(map(tuple, tree)) for tree in model.trees.values()]
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [[Level(*level) for level in tree] for tree in trees_bc.value]
        for batch in slice_batches(batches, "text", 2 * SLICE_BYTES):
            data, offsets = byte_view(batch["text"])
            non_empty = np.flatnonzero(np.diff(offsets))
            pred_idx = np.full(len(batch), len(languages))
            score = np.zeros(len(batch))
            bits_per_byte = np.full(len(batch), np.nan)
            if len(non_empty):
                bits = _text_code_lengths(
                    trees, byte_ngrams(data, offsets, order), offsets[non_empty]
                )
                pred_idx[non_empty] = bits.argmin(axis=0)
                score[non_empty] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
                bits_per_byte[non_empty] = (
                    bits.min(axis=0) / np.diff(offsets)[non_empty]
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "lang_pred": pa.array([*languages, UNDETERMINED]).take(pred_idx),
                    "score": score,
                    "bits_per_byte": pa.array(bits_per_byte, from_pandas=True),
                }
            )

    text = (
        when(or_empty().rlike(r"\p{L}") & lit(bool(languages)), col("text"))
        .otherwise("")
        .alias("text")
    )
    schema = "doc_id long, row_key binary, lang_pred string, score double, bits_per_byte double"
    return docs.select(col("doc_id").cast("long"), row_key(), text).mapInArrow(
        predict_batches, schema
    )


def _text_code_lengths(
    trees: list[list[Level]], ngrams: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return code lengths by language and text. The model is static, so each distinct n-gram is scored only once."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    return np.array(
        [
            np.add.reduceat(code_lengths(tree, distinct).take(indices), starts)
            for tree in trees
        ]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``min_score``. Preserves all columns."""
    is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return without_rows(docs, identify_languages(docs, model).where(is_rejected))
