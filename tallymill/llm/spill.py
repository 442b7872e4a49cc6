"""Arrays and a priority queue that spill to disk when they exceed a memory budget."""

import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from os import SEEK_END
from typing import IO

import numpy as np
from numpy.typing import DTypeLike

_MIN_PAGE_RECORDS = 4


@dataclass(frozen=True)
class ScratchSpace:
    """Temporary storage for data that a task spills to disk. If ``folder`` is unset, everything stays in memory.

    Random-access arrays spill when they exceed ``memory_bytes``. Files, which are read in pages, spill at a quarter
    of that. Both use anonymous temporary files, so they are cleaned up even if the task is killed.
    """

    folder: str | None
    memory_bytes: int = 32 * 2**20

    @property
    def block(self) -> int:
        """Number of entries processed per block."""
        return self.memory_bytes // 128

    def blocks(self, start: int, end: int) -> Iterator[slice]:
        return (
            slice(offset, min(offset + self.block, end))
            for offset in range(start, end, self.block)
        )

    def file(self) -> IO[bytes]:
        return tempfile.SpooledTemporaryFile(
            self.memory_bytes // 4 if self.folder else 0, dir=self.folder
        )

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if not self.folder or size * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(size, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative keys.

    Sorting the keys with their indices packed into the low bits is several times faster than a regular argsort.
    """
    n_bits = len(keys).bit_length()
    packed = keys.astype(np.int64) << n_bits | np.arange(len(keys))
    packed.sort()
    return packed & (1 << n_bits) - 1


class SpillQueue:
    """A disk-backed monotone priority queue of records with an integer ``key``.

    A pushed key must not be smaller than the last key taken. Records with equal keys are returned in FIFO order.

    The key range is partitioned into bins, whose records are stored in file pages that are reused once read. Only
    each bin's last page and the sorted front bin are held in memory. Each key in ``pivots`` gets its own bin, which
    needs no sorting and can therefore be read incrementally. A random sample of the keys makes good pivots.
    """

    def __init__(
        self, dtype: np.dtype, pivots: np.ndarray, file: IO[bytes], buffer_size: int
    ):
        self._record = dtype
        self._file = file
        self._buffer_size = buffer_size
        self._limits = np.unique(
            np.concatenate([pivots, pivots + 1, [np.iinfo(dtype["key"]).max]])
        )
        self._page_bytes = (
            max(buffer_size // len(self._limits), _MIN_PAGE_RECORDS) * dtype.itemsize
        )
        self._pages: list[list[int]] = [[] for _ in self._limits]
        self._last_pages = [bytearray() for _ in self._limits]
        self._free_pages: list[int] = []
        self._bin = self._n_buffered = 0
        self._buffered: list[bytes] = []
        # Invariant: every record with a key below _front_limit is in _front.
        self._front = np.empty(0, dtype)
        self._front_limit = 0

    def push(self, records: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        n_front = records["key"].searchsorted(
            records["key"].dtype.type(self._front_limit)
        )
        if n_front:
            head = records[:n_front]
            raw_dtype = f"V{self._record.itemsize}"
            positions = self._front["key"].searchsorted(head["key"], "right")
            self._front = np.insert(
                self._front.view(raw_dtype), positions, head.view(raw_dtype)
            ).view(self._record)
        self._buffered.append(records[n_front:].tobytes())
        self._n_buffered += len(records) - n_front
        if self._n_buffered >= self._buffer_size:
            self._flush()

    def front(self) -> np.ndarray:
        """Peek at a sorted batch of the smallest records. The batch is empty only if the queue is empty."""
        if not len(self._front):
            self._flush()
            while self._bin + 1 < len(self._limits) and not self._last_pages[self._bin]:
                self._bin += 1
            self._load()
        return self._front

    def take(self, count: int) -> np.ndarray:
        """Remove and return up to ``count`` records from the start of the front batch."""
        records, self._front = self._front[:count], self._front[count:]
        return records

    def _flush(self) -> None:
        records = self._sorted(self._buffered)
        bounds = np.append(0, records["key"].searchsorted(self._limits))
        for bin_idx in np.flatnonzero(np.diff(bounds)).tolist():
            last_page = self._last_pages[bin_idx]
            last_page += records[bounds[bin_idx] : bounds[bin_idx + 1]].tobytes()
            while len(last_page) > self._page_bytes:
                offset = (
                    self._file.seek(self._free_pages.pop())
                    if self._free_pages
                    else self._file.seek(0, SEEK_END)
                )
                self._file.write(last_page[: self._page_bytes])
                self._pages[bin_idx].append(offset)
                del last_page[: self._page_bytes]
        self._buffered, self._n_buffered = [], 0

    def _load(self) -> None:
        pages = self._pages[self._bin]
        limit = self._limits[self._bin]
        has_one_key = self._bin > 0 and self._limits[self._bin - 1] == limit - 1
        n_pages = (
            self._buffer_size * self._record.itemsize // self._page_bytes + 1
            if has_one_key
            else len(pages)
        )
        chunks = []
        for offset in pages[:n_pages]:
            self._free_pages.append(self._file.seek(offset))
            chunks.append(self._file.read(self._page_bytes))
        del pages[:n_pages]
        if not pages:
            chunks.append(self._last_pages[self._bin])
            self._last_pages[self._bin] = bytearray()
        self._front = (
            np.frombuffer(b"".join(chunks), self._record)
            if has_one_key
            else self._sorted(chunks)
        )
        self._front_limit = limit - 1 if pages else limit

    def _sorted(self, chunks: list[bytes]) -> np.ndarray:
        records = np.frombuffer(b"".join(chunks), self._record)
        return records.take(stable_argsort(records["key"]))
