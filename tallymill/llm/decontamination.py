"""Benchmark decontamination using spaced seeds to find test passages in documents despite word substitutions."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    least,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from tallymill.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    byte_view,
    combine_hashes,
    slice_batches,
    build_translation_table,
    hash_words,
)
from tallymill.llm.corpus import or_empty, row_key, prepare_for_skew_join, without_rows
from tallymill.operators.arrays import mix64
from tallymill.operators.execution import materialise

_log = logging.getLogger(__name__)

# Size of the broadcast Bloom filter in bits per benchmark seed. The total is capped at 32 MB.
_BLOOM_BITS_PER_SEED = 1024
_MAX_SIEVE_BITS = 2**28

_ASCII_NON_WORD = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
# Whitespace and punctuation from Latin-1, the General Punctuation block and CJK text.
_OTHER_NON_WORD = r"[\x{A0}-\x{A9}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
# Padding value for positions before the start or after the end of a text.
_NO_WORD_HASH = 0

# Matches one character of a script written without spaces. The ranges cover kana, CJK marks and full-width forms.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}\x{3003}-\x{30FF}\x{FF00}-\x{FFEF}])"
# The full-length hash is computed only where a document matches this many leading tokens of a short item.
_PREFIX_LENGTH = 4
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    An item shorter than the window must match exactly and in full; in scripts without spaces, the match may be
    inside a longer run of letters. Items that are shorter than every mask and also have fewer than ``min_letters``
    alphanumeric characters could match by chance, so they are skipped and their count is logged as a warning.

    A mask hashes the words at '#' positions and skips those at '-' positions. The masks must be lossless: for any
    placement of the substitutions, at least one mask must fit in the window without hashing a substituted word.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("####--##", "##-#-###")
    min_letters: int = 12

    def __post_init__(self):
        if not all(
            mask[0] == mask[-1] == "#" and len(mask) <= self.window <= 32
            for mask in self.masks
        ):
            raise ValueError(
                "A mask starts and ends with '#' and fits in the window, which has at most 32 words."
            )
        alignments = [
            {shift + offset for offset in offsets}
            for offsets in self.places
            for shift in range(self.window - offsets[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(alignment.isdisjoint(substituted) for alignment in alignments):
                raise ValueError(
                    f"No mask finds a window whose words {substituted} were changed."
                )

    @property
    def places(self) -> list[list[int]]:
        return [
            [offset for offset, char in enumerate(mask) if char == "#"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find verified matches between documents (``doc_id``, ``text``) and benchmark items (``item_id``, ``text``).

    Returns row_key, word, item_id and substitutions. Words are lowercased alphanumeric runs, and ``word`` is the
    index of the seed's first word.

    Both sides are joined on their seed hashes. Each seed carries its context words, so candidates are verified
    without rereading the texts. A Bloom filter of the benchmark's hashes drops nearly all unmatched seeds before
    the shuffle. Passages shared by several items are deduplicated before the join, keeping the smallest item ID.
    If any items are shorter than the window, a second scan of the documents finds their exact matches.
    """
    items = benchmark.select(col("item_id").cast("long"), or_empty())
    texts = docs.select(row_key(), or_empty())
    seeds = _extract_seeds(items, rule)
    seed_index = materialise(
        seeds.groupBy("seed", col("around").alias("expected")).agg(
            F.min("item_id").alias("item_id")
        )
    )
    candidates = _extract_seeds(texts, rule, _build_bloom_filter(seed_index)).join(
        seed_index, "seed"
    )
    scored = candidates.select(
        "row_key", "word", "item_id", _min_substitutions(rule).alias("substitutions")
    )
    matches = scored.filter(col("substitutions") <= rule.substitutions)
    short_items = _index_short_items(items, rule)
    return (
        matches
        if short_items.isEmpty()
        else matches.unionByName(_find_exact_matches(texts, short_items))
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's doc_id, contaminated flag, and best match (item_id, substitutions, word; null if none).

    The best match has the fewest substitutions, with ties broken by smallest item ID and then earliest word.
    Null and empty texts never match, on either side. Each row is evaluated on its own text, even if its ID is
    null or duplicated.
    """
    best_match = F.min(struct("substitutions", "item_id", "word")).alias("closest")
    matches = find_overlaps(docs, benchmark, rule).groupBy("row_key").agg(best_match)
    joined_df = docs.select("doc_id", row_key()).join(
        prepare_for_skew_join(matches), "row_key", "left"
    )
    match_cols = [f"closest.{name}" for name in ("item_id", "substitutions", "word")]
    return joined_df.select(
        "doc_id", col("closest").isNotNull().alias("contaminated"), *match_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """The documents that overlap no benchmark item, with all their columns."""
    return without_rows(docs, find_overlaps(docs, benchmark, rule))


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Return a row per seed that passes the optional filter: the first column of ``texts``, word, seed and around."""
    key_field = texts.schema[0]
    context_offsets = np.arange(-rule.reach, rule.window)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**19):
            word_hashes, row_offsets = hash_words(
                _normalize_text(batch["text"]), _ASCII_NON_WORD
            )
            for mask_offsets in rule.places:
                seeds = combine_hashes(word_hashes, mask_offsets).view(np.int64)
                starts = (
                    np.arange(len(seeds))
                    if bloom_filter is None
                    else np.flatnonzero(_might_contain(seeds, bloom_filter.value))
                )
                row_idx = np.searchsorted(row_offsets, starts, "right") - 1
                fits_in_row = starts + mask_offsets[-1] < row_offsets[row_idx + 1]
                starts = starts[fits_in_row]
                row_idx = row_idx[fits_in_row]
                context_idx = starts[:, None] + context_offsets
                in_bounds = (context_idx >= row_offsets[row_idx, None]) & (
                    context_idx < row_offsets[row_idx + 1, None]
                )
                context = np.where(
                    in_bounds,
                    word_hashes.view(np.int64).take(context_idx, mode="clip"),
                    _NO_WORD_HASH,
                )
                yield pa.record_batch(
                    {
                        key_field.name: batch[key_field.name].take(row_idx),
                        "word": starts - row_offsets[row_idx],
                        "seed": seeds[starts],
                        "around": to_list_array(
                            context.ravel(),
                            np.arange(len(starts) + 1) * len(context_offsets),
                        ),
                    }
                )

    schema = f"{key_field.name} {key_field.dataType.simpleString()}, word long, seed long, around array<long>"
    return texts.mapInArrow(extract, schema)


def _normalize_text(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_NON_WORD, " ")


def _segment_units(normalized: pa.Array) -> pa.Array:
    """Delimit the tokens at which an exact match can start and end: words, or characters in unspaced scripts."""
    return pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 ")


def _index_short_items(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Index short items for exact matching: item_id, n_units, full hash (``seed``) and prefix hash (``opening``)."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**19):
            normalized = _normalize_text(batch["text"])
            token_hashes, row_offsets = hash_words(
                _segment_units(normalized), _ASCII_NON_WORD
            )
            hash_range = _make_range_hasher(token_hashes)
            n_tokens = np.diff(row_offsets)
            alphanumeric = pc.replace_substring_regex(
                normalized, r"[^a-z0-9\x{80}-\x{10FFFF}]", ""
            )
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "n_words": np.diff(hash_words(normalized, _ASCII_NON_WORD)[1]),
                    "n_letters": pc.utf8_length(alphanumeric).cast(pa.int64()),
                    "n_units": n_tokens,
                    "seed": hash_range(row_offsets[:-1], n_tokens),
                    "opening": hash_range(
                        row_offsets[:-1], np.minimum(n_tokens, _PREFIX_LENGTH)
                    ),
                }
            )

    schema = "item_id long, n_words long, n_letters long, n_units long, seed long, opening long"
    short_items = materialise(
        items.mapInArrow(hash_items, schema).filter(
            col("n_words").between(1, rule.window - 1)
        )
    )
    meets_min_length = (col("n_words") >= min(map(len, rule.masks))) | (
        col("n_letters") >= rule.min_letters
    )
    if n_skipped := short_items.filter(~meets_min_length).count():
        _log.warning(
            "Benchmark items skipped as too short to be told from chance: %d", n_skipped
        )
    return short_items.filter(meets_min_length).drop("n_words", "n_letters")


def _find_exact_matches(texts: DataFrame, short_items: DataFrame) -> DataFrame:
    """Return row_key, word, item_id and substitutions for every occurrence of a short item's full token sequence."""
    lengths = sorted(
        row.n_units for row in short_items.select("n_units").distinct().collect()
    )
    bloom_filter = _build_bloom_filter(
        short_items.select(explode(array("seed", "opening")).alias("seed"))
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 2**19):
            normalized = _normalize_text(batch["text"])
            segmented = _segment_units(normalized)
            token_hashes, row_offsets = hash_words(segmented, _ASCII_NON_WORD)
            hash_range = _make_range_hasher(token_hashes)
            word_idx = np.cumsum(_word_start_mask(normalized))[
                _word_start_mask(segmented)
            ]
            for prefix_length, item_lengths in groupby(
                lengths, lambda length: min(length, _PREFIX_LENGTH)
            ):
                positions = np.arange(len(token_hashes) - prefix_length + 1)
                starts = positions[
                    _might_contain(
                        hash_range(positions, prefix_length), bloom_filter.value
                    )
                ]
                row_idx = np.searchsorted(row_offsets, starts, "right") - 1
                for length in item_lengths:
                    fits_in_row = starts + length <= row_offsets[row_idx + 1]
                    starts = starts[fits_in_row]
                    row_idx = row_idx[fits_in_row]
                    seeds = hash_range(starts, length)
                    if len(
                        hits := np.flatnonzero(
                            _might_contain(seeds, bloom_filter.value)
                        )
                    ):
                        keys = batch["row_key"].take(row_idx[hits])
                        word_offsets = (
                            word_idx[starts[hits]]
                            - word_idx[row_offsets[row_idx[hits]]]
                        )
                        yield pa.record_batch(
                            {"row_key": keys, "word": word_offsets, "seed": seeds[hits]}
                        )

    seed_index = short_items.groupBy("seed").agg(F.min("item_id").alias("item_id"))
    matches = texts.mapInArrow(extract, "row_key binary, word long, seed long").join(
        seed_index, "seed"
    )
    return matches.select("row_key", "word", "item_id", lit(0).alias("substitutions"))


def _word_start_mask(normalized: pa.Array) -> np.ndarray:
    """Return a boolean mask over the non-separator bytes that marks the first byte of each word."""
    data, row_offsets = byte_view(normalized)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(_ASCII_NON_WORD) + b" ", np.uint8
    ) != ord(" ")
    follows_word_byte = np.roll(is_word_byte, 1)
    follows_word_byte[row_offsets] = False
    return ~follows_word_byte[is_word_byte]


def _make_range_hasher(token_hashes: np.ndarray) -> Callable:
    """Return a function mapping starts and lengths to polynomial hashes of those ranges, in O(1) per range."""
    powers, inverses = (
        np.full(
            len(token_hashes) + 1, pow(_HASH_BASE, sign, 2**64), np.uint64
        ).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = sizes_to_offsets((token_hashes * powers[:-1]).view(np.int64)).view(
        np.uint64
    )
    return lambda starts, lengths: mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter with one bit set per seed. Saturation increases shuffle size but never loses a match."""
    n_bits = min(
        1 << (max(seeds.count(), 1) * _BLOOM_BITS_PER_SEED).bit_length() - 1,
        _MAX_SIEVE_BITS,
    )
    bits = seeds.select(col("seed").bitwiseAND(n_bits - 1).alias("bit"))
    bitmap_words = bits.groupBy(shiftright("bit", 6).alias("place")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = (column.to_numpy() for column in bitmap_words.toArrow().columns)
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[indices] = values
    return seeds.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    return (bitmap.take((seeds >> 6) & (len(bitmap) - 1)) >> (seeds & 63)) & 1 == 1


def _min_substitutions(rule: OverlapRule) -> Column:
    """Return the minimum substitution count over the windows around a seed match, or null if none fits both texts."""
    context_size = rule.reach + rule.window

    def build_bitmap(predicate) -> Column:
        flags = [
            predicate(col("around")[i], col("expected")[i]) for i in range(context_size)
        ]
        return sum(flag.cast("long") * (1 << i) for i, flag in enumerate(flags))

    def min_over_windows(bits: Column) -> Column:
        window_masks = [
            ((1 << rule.window) - 1) << start for start in range(rule.reach + 1)
        ]
        substitution_counts = [
            when(
                bits.in_both.bitwiseAND(mask) == mask,
                bit_count(bits.changed.bitwiseAND(mask)),
            )
            for mask in window_masks
        ]
        # The context of a seed from the shortest mask contains a full window unless the item is shorter than that.
        is_exact_match = (bit_count(bits.in_item) < rule.window) & (
            bits.changed.bitwiseAND(bits.in_item) == 0
        )
        return least(*substitution_counts, when(is_exact_match, 0))

    bitmaps = struct(
        build_bitmap(lambda doc_word, item_word: doc_word != item_word).alias(
            "changed"
        ),
        build_bitmap(lambda doc_word, item_word: item_word != _NO_WORD_HASH).alias(
            "in_item"
        ),
        build_bitmap(
            lambda doc_word, item_word: (doc_word != _NO_WORD_HASH)
            & (item_word != _NO_WORD_HASH)
        ).alias("in_both"),
    )
    # Pass the bitmaps through a lambda so they are evaluated once rather than once per window.
    return transform(array(bitmaps), min_over_windows)[0]
