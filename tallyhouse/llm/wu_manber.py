"""Multi-pattern search with block shift tables (Wu and Manber, 1994), vectorized over a text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    mask_first_bytes,
    flatten,
    slice_by_size,
    concat_ranges,
    substrings,
)

# The text is split into lanes of this many bytes, whose cursors all advance in one NumPy step.
_LANE_BYTES = 512
_MAX_WINDOW_BYTES = 32
_COMPARE_BATCH_BYTES = 1 << 20


class WuManber:
    """Finds every occurrence of non-empty byte ``patterns``, including overlapping matches.

    A shift cannot exceed the length of a table's shortest pattern, so patterns are grouped by
    length into one table per power of two. Short patterns then do not slow down long ones.
    """

    def __init__(self, patterns: pa.Array):
        self._patterns = patterns.cast(pa.large_binary())
        data, offsets = flatten(patterns)
        self.lengths = np.diff(offsets)
        windows = np.minimum(2 ** np.log2(self.lengths).astype(int), _MAX_WINDOW_BYTES)
        self._tables = [
            _ShiftTable(
                uint64_windows(data),
                offsets[1:],
                np.flatnonzero(windows == window),
                int(window),
            )
            for window in np.unique(windows)
        ]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match in ``text``."""
        cells = uint64_windows(text)
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            for ends, pattern_ids in table.candidates(cells):
                candidates = np.stack([ends - self.lengths[pattern_ids], pattern_ids])
                matches.extend(self._confirmed(text, candidates[:, candidates[0] >= 0]))
        starts, pattern_ids = np.concatenate(matches, axis=1)
        return starts, pattern_ids

    def _confirmed(
        self, text: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        for batch in slice_by_size(self.lengths[candidates[1]], _COMPARE_BATCH_BYTES):
            starts, pattern_ids = candidates[:, batch]
            candidate_bytes = substrings(text, starts, self.lengths[pattern_ids])
            is_match = pc.equal(candidate_bytes, self._patterns.take(pattern_ids))
            yield candidates[:, batch][:, is_match.to_numpy(zero_copy_only=False)]


class _ShiftTable:
    """Shift table and hash buckets built from the last ``window`` bytes of the given patterns."""

    def __init__(
        self, cells: np.ndarray, ends: np.ndarray, pattern_ids: np.ndarray, window: int
    ):
        ends = ends[pattern_ids]
        self._window = window
        self._block = min(8, (window + 1) // 2)
        self._bits = int(np.clip((4 * window * len(pattern_ids)).bit_length(), 12, 24))

        max_shift = window - self._block + 1
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._hash(cells, ends - shift)] = shift

        keys = self._bucket_keys(cells, ends)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def _hash(self, cells: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = mask_first_bytes(cells[ends - self._block], self._block)
        return ((blocks * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)

    def _bucket_keys(self, cells: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket windows by last-block hash, then sort by first-block hash."""
        prefix_hashes = self._hash(cells, ends - self._window + self._block)
        return self._hash(cells, ends) << self._bits | prefix_hashes

    def stops(self, cells: np.ndarray) -> np.ndarray:
        """Return the window end offsets that have a zero shift and cannot be skipped."""
        cursors = np.arange(self._window, len(cells) + 1, _LANE_BYTES)
        limits = np.minimum(cursors + _LANE_BYTES, len(cells) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(cells, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def candidates(self, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and pattern indices of candidate matches in bounded batches."""
        ends = self.stops(cells)
        keys = self._bucket_keys(cells, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_size(counts, _COMPARE_BATCH_BYTES):
            entry_indices = concat_ranges(bucket_starts[batch], counts[batch])
            yield np.repeat(ends[batch], counts[batch]), self._patterns[entry_indices]
