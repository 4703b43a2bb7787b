"""Anchor hashes, which are equal for identical byte windows and often shared by adjacent windows.

A window's anchor is its minimizer: the minimum hash over its half-length substrings. It changes
only about four times per window length, so a text has far fewer anchors than windows.
"""

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    mask_first_bytes,
    mix64,
    concat_ranges,
    find_runs,
)

_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


def anchor_windows(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Compute anchors for all windows of ``length`` bytes that do not cross a text boundary."""
    ngram_size = (length + 1) // 2
    words64 = uint64_windows(data)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    is_full_window = np.ones(len(data), bool)
    is_full_window[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SIZE):
        chunk = words64[chunk_start : chunk_start + _CHUNK_SIZE + length - 1].copy()
        hashes = np.zeros(len(chunk) - ngram_size + 1, np.uint64)
        for offset in range(0, ngram_size, 8):
            hashes ^= mask_first_bytes(
                chunk[offset : offset + len(hashes)], ngram_size - offset
            )
            hashes *= GOLDEN_RATIO_64
        minimizers = _sliding_minimum(hashes, length - ngram_size + 1)
        starts, counts = find_runs(
            minimizers, is_full_window[chunk_start : chunk_start + len(minimizers)]
        )
        valid = is_full_window[chunk_start + starts]
        runs.append(
            (
                chunk_start + starts[valid],
                counts[valid],
                mix64(minimizers[starts[valid]]),
            )
        )
    return AnchorRuns(*map(np.concatenate, zip(*runs)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def find_first_occurrences(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first-occurrence offset and hash. ``starts`` must be ascending.

    On a hash collision, a window may map to its own start instead of its first occurrence.
    """
    words64 = uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(
            hashes ^ mask_first_bytes(words64[starts + offset], length - offset)
        )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    first_starts = starts[first_indices[inverse]]
    for offset in range(0, length, 8):
        diff_bits = words64[starts + offset] ^ words64[first_starts + offset]
        first_starts = np.where(
            mask_first_bytes(diff_bits, length - offset), starts, first_starts
        )
    return first_starts, hashes
