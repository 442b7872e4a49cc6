"""External-memory suffix and LCP array construction by induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it is larger than the next suffix, and *S-type* otherwise. An *LMS* (leftmost S-type) suffix
is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending scan induces the order of
all L-type suffixes, from which a descending scan induces the rest. The LMS suffixes themselves are sorted by naming
the LMS substrings between them and recursing on the reduced string. A run of one symbol is induced in a single
step, so repetitive text needs no extra steps.

A suffix array of length n has n + 1 longest common prefix (LCP) values: entry i is the LCP of suffixes i - 1 and i.
"""

import numpy as np

from tallymill.llm.batches import expand_segments
from tallymill.llm.spill import ScratchSpace, SpillQueue, stable_argsort
from tallymill.operators.arrays import run_starts

_MAX_STEP = 2**14
_TARGET_LANDMARKS = 48


def sort_suffixes(
    text: np.ndarray, n_symbols: int, max_lcp: int, scratch: ScratchSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array, with LCP values capped at ``max_lcp``.

    ``text`` must have at least two symbols and end with a sentinel 0 that occurs nowhere else.

    Queues spill to disk, and the text and all text-sized arrays are memory-mapped, so memory usage scales with
    the scratch budget rather than the text length.
    """
    level = _RecursionLevel(text, n_symbols, max_lcp, scratch)
    lms_positions = level.valleys()
    lms_order = level.rank_stretches(lms_positions)
    reduced_text, n_names = level.name_stretches(lms_positions, lms_order)
    if n_names == len(lms_positions):
        reduced_lcps = scratch.zeros(len(lms_positions) + 1, level.lcp)
    elif len(reduced_text) <= scratch.block // 2:
        lms_order, reduced_lcps = _sort_by_prefix_doubling(reduced_text, max_lcp)
    else:
        lms_order, reduced_lcps = sort_suffixes(reduced_text, n_names, max_lcp, scratch)
    return level.induce(*level.sorted_valleys(lms_positions, lms_order, reduced_lcps))


def _sort_by_prefix_doubling(
    text: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the base case in memory by ranking prefixes of length 1, 2, 4, ... until all ranks are unique."""
    size, ranks = len(text), [text]
    while ranks[-1].max() < size - 1:
        pairs = ranks[-1].astype(np.int64) * size + np.roll(
            ranks[-1], -(1 << len(ranks) - 1)
        )
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(text.dtype))
    suffix_array = stable_argsort(ranks.pop())
    lcps = np.zeros(size + 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcps[1:-1] += (
            rank[suffix_array[:-1] + lcps[1:-1]] == rank[suffix_array[1:] + lcps[1:-1]]
        ) * (1 << power)
    return suffix_array, np.minimum(lcps, max_lcp)


class _RecursionLevel:
    """Induced sorting state and operations for one recursion level."""

    def __init__(
        self, text: np.ndarray, n_symbols: int, max_lcp: int, scratch: ScratchSpace
    ):
        self.text = text
        self.n_symbols = n_symbols
        self.cap = max_lcp
        self.scratch = scratch
        self.index = (
            np.int32 if max(len(text) + n_symbols, max_lcp) < 2**30 else np.int64
        )
        self.lcp = np.min_scalar_type(max_lcp + 1)
        # ``next_key`` is the key of the suffix to be induced, and ``lcp`` is the LCP with the previous suffix that
        # has the same key.
        self.record = np.dtype(
            [(name, self.index) for name in ("key", "next_key", "position", "lcp")]
        )
        self.never = np.iinfo(self.index).max
        self._measure_runs()

    def _measure_runs(self) -> None:
        """Compute run lengths and allocate a *slot* for each (symbol, run length) that a suffix can start with.

        A sort key is twice the slot index. Seeds sort after all slots of their symbol, so their keys are odd.
        """
        self.run_so_far = self.scratch.zeros(len(self.text), self.index)
        self.first_slot = self.scratch.zeros(self.n_symbols + 1, self.index)
        self.run_so_far[0] = self.first_slot[1:][self.text[0]] = 1
        for block in self.scratch.blocks(1, len(self.text)):
            positions = np.arange(block.start, block.stop, dtype=self.index)
            starts = np.maximum.accumulate(
                positions * (self.text[block] != self.text[_shift_left(block)])
            )
            self.run_so_far[block] = (
                positions
                + 1
                - np.maximum(starts, block.start - self.run_so_far[block.start - 1])
            )
            np.maximum.at(self.first_slot[1:], self.text[block], self.run_so_far[block])
        np.cumsum(self.first_slot, out=self.first_slot)
        self.n_slots = int(self.first_slot[-1])

    def valleys(self) -> np.ndarray:
        """Return the LMS positions (the start of each local minimum in the text), including the sentinel."""
        lms_positions = self.scratch.zeros(len(self.text) // 2 + 1, self.index)
        count = 0
        boundaries = np.empty(0, np.int64)
        is_increase = np.empty(0, bool)
        for block in self.scratch.blocks(1, len(self.text)):
            previous = self.text[_shift_left(block)]
            current = self.text[block]
            changes = np.flatnonzero(previous != current)
            boundaries = np.append(boundaries[-1:], changes + block.start)
            is_increase = np.append(is_increase[-1:], (current > previous)[changes])
            block_positions = boundaries[:-1][is_increase[1:] & ~is_increase[:-1]]
            lms_positions[count : count + len(block_positions)] = block_positions
            count += len(block_positions)
        lms_positions[count] = len(self.text) - 1
        return lms_positions[: count + 1]

    def rank_stretches(self, lms_positions: np.ndarray) -> np.ndarray:
        """Return indices into ``lms_positions`` sorted by LMS substring. Any seed order induces this ordering."""
        lms_id_at = self.scratch.zeros(len(self.text), self.index)
        lms_order = self._like(lms_positions)
        count = 0
        for block in self.scratch.blocks(0, len(lms_positions)):
            lms_id_at[lms_positions[block]] = np.arange(block.start, block.stop) + 1
        order, _ = self.induce(lms_positions, None)
        for block in self.scratch.blocks(0, len(order)):
            lms_ids = lms_id_at.take(order[block])
            block_indices = lms_ids[lms_ids > 0] - 1
            lms_order[count : count + len(block_indices)] = block_indices
            count += len(block_indices)
        return lms_order

    def name_stretches(
        self, lms_positions: np.ndarray, lms_order: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Name each LMS substring by its dense rank, and return the reduced string and its alphabet size."""
        reduced_text = self._like(lms_positions)
        n_names = 1
        for block in self.scratch.blocks(1, len(lms_order)):
            previous = lms_order[_shift_left(block)]
            current = lms_order[block]
            left = lms_positions.take(previous)
            right = lms_positions.take(current)
            length = lms_positions.take(current + 1) - right + 1
            is_same_length = (
                lms_positions.take(previous + 1, mode="clip") - left + 1 == length
            )
            is_new = self.common_prefix(left, right, length * is_same_length) < length
            reduced_text[current] = n_names - 1 + np.cumsum(is_new)
            n_names += int(is_new.sum())
        return reduced_text, n_names

    def sorted_valleys(
        self, lms_positions: np.ndarray, lms_order: np.ndarray, reduced_lcps: np.ndarray
    ):
        """Return the positions and LCPs of the sorted LMS suffixes.

        Each LCP covers the fully matching LMS substrings plus the common prefix of the first pair that differs.
        """
        order = self._like(lms_positions)
        lcps = self.scratch.zeros(len(lms_positions) + 1, self.lcp)
        order[0] = lms_positions[-1]
        for block in self.scratch.blocks(1, len(lms_order)):
            order[block] = lms_positions.take(lms_order[block])
            left, right = (
                lms_positions.take(lms_order[s] + reduced_lcps[block])
                for s in (_shift_left(block), block)
            )
            matched_length = np.minimum(right - order[block], self.cap)
            lcps[block] = matched_length + self.common_prefix(
                left, right, self.cap - matched_length
            )
        return order, lcps

    def induce(self, lms_positions: np.ndarray, lcps: np.ndarray | None):
        """Induce the order of all suffixes from the given LMS order, along with their LCPs if ``lcps`` is given."""
        order, lcps = self._scan(
            *self._scan(lms_positions, lcps, downwards=False), downwards=True
        )
        order[0] = len(self.text) - 1
        return order, lcps

    def common_prefix(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCPs up to ``limits`` by direct comparison. Intended for pairs known to mismatch early."""
        lengths = np.zeros(len(left), self.index)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self.text.take(left[active] + offset)
                == self.text.take(right[active] + offset)
            ]
            offset += 1
            lengths[active] = offset
            active = active[limits[active] > offset]
        return lengths

    def _scan(self, seeds: np.ndarray, seed_lcps: np.ndarray | None, downwards: bool):
        """Pop suffixes in key order, pushing each one's predecessor in the text if it comes later in the scan.

        An ascending scan returns the L-type suffixes and a descending scan returns all suffixes, both in reverse
        scan order. The sentinel is induced last, as position -1.
        """
        order = self.scratch.zeros(len(self.text), self.index)
        count = 0
        lcps = (
            None
            if seed_lcps is None
            else self.scratch.zeros(len(self.text) + 1, self.lcp)
        )
        lcp_state = None if seed_lcps is None else _LcpState(self, downwards)
        with self.scratch.file() as file:
            queue = SpillQueue(
                self.record, self._landmarks(downwards), file, self.scratch.block
            )
            for block in self.scratch.blocks(0, len(seeds)):
                records = self._records(
                    seeds[block],
                    self.keys(seeds[block], downwards, as_seeds=True),
                    downwards,
                )
                records["lcp"] = 0 if seed_lcps is None else seed_lcps[block]
                queue.push(records.take(stable_argsort(records["key"])))
            while len(front := queue.front()[:_MAX_STEP]):
                popped, sources, induced = self._step(queue, front, downwards)
                output_rows = slice(None) if downwards else popped["key"] & 1 == 0
                positions = popped["position"][output_rows]
                order[count : count + len(positions)] = positions
                if lcp_state:
                    popped_lcps, induced["lcp"] = lcp_state.advance(
                        popped, sources, induced
                    )
                    lcps[count : count + len(positions)] = popped_lcps[output_rows]
                count += len(positions)
                queue.push(induced)
        if lcps is None:
            return order[:count][::-1], None
        lcps[0] = 0
        return order[:count][::-1], lcps[: count + 1][::-1]

    def _step(
        self, queue: SpillQueue, front: np.ndarray, downwards: bool
    ) -> tuple[np.ndarray, ...]:
        """Pop a batch of suffixes that all precede any suffix they induce. Return the popped records, followed by
        the source indices and records of the induced suffixes, in key order."""
        ready = front[: front["key"].searchsorted(front["next_key"].min(), "right")]
        n_induced = self.run_so_far.take(ready["position"] - 1) * (
            ready["next_key"] != self.never
        )
        popped = queue.take(
            min(n_induced.cumsum().searchsorted(self.scratch.block) + 1, len(ready))
        )
        sources, run_offsets = expand_segments(n_induced[: len(popped)])
        keys = popped["next_key"][sources] + 2 * run_offsets
        order = stable_argsort(keys)
        positions = popped["position"][sources] - 1 - run_offsets
        return (
            popped,
            sources[order],
            self._records(positions[order], keys[order], downwards),
        )

    def keys(
        self, positions: np.ndarray, downwards: bool, as_seeds: bool = False
    ) -> np.ndarray:
        """Return seed keys if ``as_seeds``, otherwise sort keys assuming each suffix starts at the end of a run."""
        symbols = self.text.take(positions).astype(np.intp)
        if downwards:
            return (
                2 * (self.n_slots - self.first_slot.take(symbols + (not as_seeds)))
                - as_seeds
            )
        return 2 * self.first_slot.take(symbols + as_seeds) - as_seeds

    def _records(
        self, positions: np.ndarray, keys: np.ndarray, downwards: bool
    ) -> np.ndarray:
        records = np.empty(len(positions), self.record)
        predecessor_keys = self.keys(positions - 1, downwards)
        records["key"], records["position"] = keys, positions
        records["next_key"] = np.maximum(
            predecessor_keys, (predecessor_keys <= keys) * self.index(self.never)
        )
        return records

    def _landmarks(self, downwards: bool) -> np.ndarray:
        size = len(self.text)
        n_samples = max(
            size // self.scratch.block, min(size // _MAX_STEP * 4, _TARGET_LANDMARKS)
        )
        sample = np.random.default_rng(0).integers(size, size=n_samples)
        run_keys = self.keys(sample, downwards) + 2 * (self.run_so_far[sample] - 1)
        return np.append(run_keys, self.keys(sample, downwards, as_seeds=True))

    def _like(self, lms_positions: np.ndarray) -> np.ndarray:
        return self.scratch.zeros(len(lms_positions), self.index)


class _LcpState:
    """State for inducing LCP values during a scan.

    The LCP of two suffixes pushed consecutively under one key is that key's run length plus the LCP of their
    sources, which is the minimum LCP scanned between the two sources. A past value can only be such a minimum if it
    is smaller than all later ones, so the candidates form a monotonic stack whose size is bounded by the LCP cap.
    """

    def __init__(self, level: _RecursionLevel, downwards: bool):
        self._level, self._downwards = level, downwards
        self._since = level.scratch.zeros(level.n_slots, level.index)
        self._ranks = np.empty(0, np.int64)
        self._minima = np.empty(0, level.lcp)
        self._n_taken, self._last = 0, None

    def advance(
        self, popped: np.ndarray, sources: np.ndarray, induced: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the state and return the LCPs of the popped suffixes and of the suffixes they induced."""
        popped_lcps = self._own_lcps(popped)
        slots = induced["key"] >> 1
        values = np.concatenate([self._minima, popped_lcps])
        ranks = np.concatenate(
            [self._ranks, np.arange(self._n_taken, self._n_taken + len(popped))]
        )
        ends = sources + len(self._minima) + 1
        slot_starts = run_starts(slots)
        starts = np.concatenate([ends[:1], ends[:-1]])
        starts[slot_starts] = self._ranks.searchsorted(self._since[slots[slot_starts]])
        self._since[slots[slot_starts - 1]] = (
            sources[slot_starts - 1] + self._n_taken + 1
        )

        reverse_cummin = np.minimum.accumulate(values[::-1])
        stack_indices = len(values) - 1 - run_starts(reverse_cummin)[::-1]
        self._ranks, self._minima = ranks[stack_indices], values[stack_indices]
        self._n_taken += len(popped)
        run_lengths = popped["position"][sources] - induced["position"]
        return popped_lcps, np.minimum(
            run_lengths + _range_minima(values, starts, ends), self._level.cap
        )

    def _own_lcps(self, popped: np.ndarray) -> np.ndarray:
        """Return each popped suffix's LCP with the previous suffix in the scan.

        A record's stored LCP is only valid within its key. At a key boundary, the suffixes mismatch within a run
        of one symbol.
        """
        previous, self._last = popped[:1] if self._last is None else self._last, popped[
            -1:
        ]
        keys, positions = (
            np.concatenate([previous[name], popped[name]])
            for name in ("key", "position")
        )
        boundaries = np.flatnonzero(keys[1:] != keys[:-1])
        level = self._level
        left = positions[boundaries]
        right = positions[boundaries + 1]
        lcps = popped["lcp"].astype(level.lcp)
        run_lengths = np.minimum(
            (keys[boundaries] - level.keys(left, self._downwards)) // 2 + 1, level.cap
        )
        lengths = run_lengths * (level.text.take(left) == level.text.take(right))
        is_seed = keys[boundaries + 1] & 1 == 1
        lengths[is_seed] = level.common_prefix(
            left[is_seed], right[is_seed], lengths[is_seed]
        )
        lcps[boundaries] = lengths
        return lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    powers = np.frexp(ends - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )


def _shift_left(block: slice) -> slice:
    return slice(block.start - 1, block.stop - 1)
