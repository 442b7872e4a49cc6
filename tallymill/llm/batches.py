"""Vectorised NumPy operations on the string columns of Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymill.operators.arrays import run_starts, mix64

SLICE_BYTES = 2 * 2**20

_SPACE = 0x20
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and n + 1 value offsets of a string or binary array, which must have no nulls."""
    _, offset_buffer, data = values.buffers()
    dtype = np.dtype(
        np.int64 if values.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offset_buffer, dtype, len(values) + 1, values.offset * dtype.itemsize
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes in ``column``. This keeps
    arrays with one element per byte small regardless of Spark's batch size."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = byte_view(batch.column(column))
            for start, end in pairwise(
                [*run_starts(offsets[:-1] // slice_bytes), batch.num_rows]
            ):
                yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the sizes of n contiguous segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(sizes)[segment_idx],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table for ``hash_words`` that lowercases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the n + 1 offsets that delimit each text's hashes."""
    data, offsets = byte_view(texts)
    normalised = data.tobytes().translate(translation_table) + b" " * 8
    is_word_byte = np.frombuffer(normalised, np.uint8, len(data) + 1) != _SPACE
    continues_word = is_word_byte & np.roll(is_word_byte, 1)
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word)
    lengths = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1 - starts

    # Read words in 8-byte blocks, shifting out any bytes past the end of the word.
    n_blocks = (lengths + 7) >> 3
    word_idx, block_idx = expand_segments(n_blocks)
    remaining = lengths[word_idx] - 8 * block_idx
    blocks = np.ndarray(len(data), "<u8", normalised, strides=(1,))[
        starts[word_idx] + 8 * block_idx
    ]
    blocks <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    hashes = np.add.reduceat(
        mix64(blocks + remaining.view(np.uint64) * _GOLDEN_RATIO_64),
        sizes_to_offsets(n_blocks)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def combine_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the word hashes at the given ascending offsets into one hash per complete sliding window."""
    combined = np.zeros(max(len(hashes) - offsets[-1], 0), np.uint64)
    for offset, factor in zip(
        offsets, mix64(np.array(offsets)) | np.uint64(1), strict=True
    ):
        combined += hashes[offset : offset + len(combined)] * factor
    return combined
