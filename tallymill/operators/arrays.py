"""Small helpers on Arrow columns and NumPy arrays, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of vectors as a double-precision matrix with one row each."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_compact_bytes(values: np.ndarray) -> bytes:
    """Numbers in the narrowest type that holds them all exactly, followed by the three-character code of that type."""
    candidates = {"f": [np.float32], "i": [np.int8, np.uint16, np.int32]}.get(
        values.dtype.kind, []
    )
    with np.errstate(over="ignore"):
        narrow = next(
            (
                copy
                for copy in map(values.astype, candidates)
                if np.array_equal(copy, values)
            ),
            values,
        )
    return narrow.tobytes() + narrow.dtype.str.encode()


def from_compact_bytes(data: bytes | pa.Buffer) -> np.ndarray:
    """The values that ``as_narrow_bytes`` was given; integers and floats come back with 64 bits."""
    narrow = np.frombuffer(data[:-3], bytes(data[-3:]).decode())
    return narrow.astype({"f": np.float64, "b": bool}.get(narrow.dtype.kind, np.int64))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def mix64(numbers: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit numbers that spreads every bit over all others."""
    mixed = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
