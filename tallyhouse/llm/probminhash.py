"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash (Ertl, 2020)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_substrings,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tallyhouse.llm.words import WordBuffer


class Shingles(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch, weighted by occurrence count."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(*self.offsets[row : row + 2])
        return self.hashes[row_slice], self.weights[row_slice]

    def rows(self) -> np.ndarray:
        return segment_ids(np.diff(self.offsets))


def extract_weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    """Extract the distinct shingle hashes of each text, with their counts as weights.

    A text with fewer than ``shingle_words`` words has one shingle; a text with no words has none.
    """
    words = WordBuffer(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text still produces one full shingle.
    padded = np.insert(
        hash_substrings(words.data, words.starts, words.lengths),
        np.repeat(words.offsets[1:], shingle_words),
        0,
    )
    rolling_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for i in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64 + padded[i : i + len(rolling_hashes)]
        )

    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = rolling_hashes[
        concat_ranges(
            lengths_to_offsets(word_counts + shingle_words)[:-1], shingle_counts
        )
    ]
    row_ids = segment_ids(shingle_counts)
    hash_order = np.argsort(hashes)
    hashes = hashes[hash_order[stable_argsort(row_ids[hash_order])]]
    run_starts, weights = find_runs(hashes, row_ids)
    return Shingles(
        hashes[run_starts],
        weights,
        np.searchsorted(run_starts, lengths_to_offsets(shingle_counts)),
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures, one row per text.

    Two signatures match in each register with probability equal to the similarity of their texts.

    Each shingle is a Poisson process with its weight as the rate, seeded by its hash. Each arrival
    is assigned to a random register, which keeps the shingle that arrives first. A shingle stops
    once its arrival time reaches the maximum over its text's registers; most stop after one arrival.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full((num_texts, num_registers), np.inf)
    signatures = np.zeros((num_texts, num_registers), np.uint64)
    hashes, rates, row_ids = shingles.hashes, shingles.weights, shingles.rows()
    last_times = np.zeros(len(hashes))
    num_arrivals = 0
    while len(hashes):
        # Short texts need many arrivals per shingle, so each iteration samples a larger batch.
        arrival_ids = np.arange(
            num_arrivals,
            num_arrivals := num_arrivals + num_arrivals // 2 + 1,
            dtype=np.uint64,
        )
        random_bits = mix64(hashes + GOLDEN_RATIO_64 * arrival_ids[:, None])
        interarrival_times = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / rates
        )
        times = last_times + np.cumsum(interarrival_times, axis=0)
        register_ids = row_ids * num_registers + (
            (random_bits.view(np.int64) & 2**24 - 1) * num_registers >> 24
        )

        np.minimum.at(min_times.ravel(), register_ids.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times.take(register_ids) == times)
        signatures.put(
            register_ids.take(min_indices), hashes[min_indices % len(hashes)]
        )
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[row_ids])
        hashes, rates, row_ids, last_times = (
            values[active] for values in (hashes, rates, row_ids, times[-1])
        )
    return signatures


def hash_bands(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Split each signature into ``bands`` equal-sized LSH bands and hash each band."""
    register_hashes = mix64(
        signatures + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        register_hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)
    )


def probability_jaccard(left: tuple, right: tuple) -> float:
    """Compute the exact probability Jaccard similarity of two weighted shingle sets.

    This is the sum, over shared shingles i, of 1 / sum_j max(x_j/x_i, y_j/y_i). It reduces to the
    standard Jaccard similarity when all weights are equal. Sorting the shared shingles by x/y
    determines the larger argument of every maximum at once.
    """
    (x_hashes, x_weights), (y_hashes, y_weights) = left, right
    _, x_indices, y_indices = np.intersect1d(
        x_hashes, y_hashes, assume_unique=True, return_indices=True
    )
    order = np.argsort(x_weights[x_indices] / y_weights[y_indices])
    x = x_weights[x_indices[order]]
    y = y_weights[y_indices[order]]
    x_dominant_sums = x_weights.sum() - np.cumsum(x)
    y_dominant_sums = y_weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_dominant_sums / x + y_dominant_sums / y)))
