"""Compute token counts for a unigram tokenizer without materializing the tokens.

The best segmentation of a pre-token's prefix does not depend on what follows it. Distinct
pre-tokens are therefore inserted into a trie whose nodes hold the forward (Viterbi) score of their
prefix, computed once per shared prefix. Each pre-token's terminal node holds its token count.
"""

import math
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.arrays import (
    flatten,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from tallyhouse.llm.frames import add_columns
from tallyhouse.llm.pretokens import TOKENIZER_CHUNK_BYTES, split_distinct_pretokens
from tallyhouse.llm.words import SPACE

# SentencePiece's whitespace marker, and its unknown-piece penalty relative to the lowest score.
_SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10
# Scores are fixed-point multiples of this fraction of a nat, so that sums and ties are exact.
SCORE_UNIT = 2**-20
# Cost and token count are packed into one integer, which compares by cost and then by count.
_COUNT_BITS = 32
_COUNTS_SCHEMA = "n_pretokens BIGINT, n_tokens BIGINT, log_probability DOUBLE"


def count_tokens(
    docs: DataFrame, model_path: str, trie_bytes: int = TOKENIZER_CHUNK_BYTES
) -> DataFrame:
    """Add ``n_pretokens``, plus the ``n_tokens`` and ``log_probability`` of the best segmentation.

    ``model_path`` points to a SentencePiece model that supplies the normalizer and vocabulary; see
    ``piece_scores``. A pre-token is a run of spaces plus the non-space characters after it. Ties
    between segmentations go to the one with the fewest tokens. An out-of-vocabulary character
    counts as one token per UTF-8 byte if the model uses byte fallback, otherwise as one token.

    Null and empty texts have no tokens. Rows are processed independently, without a shuffle. Each
    trie covers about ``trie_bytes`` of text, which bounds memory without affecting the counts.
    """
    model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    scorer = UnigramScorer(
        piece_scores(model), model.is_byte(model.piece_to_id("<0x00>"))
    )
    return add_columns(
        docs,
        ["text"],
        _COUNTS_SCHEMA,
        partial(_count_batch_tokens, model, scorer),
        trie_bytes,
    )


def token_totals(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``count_tokens`` output into document and token totals. Null keys form a group."""
    tokens = F.coalesce(F.sum("n_tokens"), F.lit(0))
    return counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"), tokens.alias("n_tokens")
    )


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probability of each non-special piece, with whitespace markers as spaces.

    Unigram models store log-probabilities directly. BPE models store only integer ranks, so their
    probabilities are estimated from the piece order using Zipf's law.
    """
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i
        for i in range(model.get_piece_size())
        if not any(check(i) for check in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        total = sum(1 / rank for rank in range(1, len(ids) + 1))
        scores = [-math.log(rank * total) for rank in range(1, len(ids) + 1)]
    return {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): s for i, s in zip(ids, scores)
    }


class Trie(NamedTuple):
    """A trie stored in depth-first order, with each node's incoming character and depth.

    A node's parent is the nearest preceding node one level up. ``terminals`` holds the index of
    the node at which each inserted word ends.
    """

    characters: str
    depths: np.ndarray
    terminals: np.ndarray


def build_trie(words: pa.Array) -> Trie:
    """Build a trie from distinct, non-empty words.

    In sorted order, each word adds only the nodes beyond its common prefix with the previous word.
    """
    order = pc.sort_indices(words).to_numpy()
    words = words.cast(pa.large_string()).take(order)
    code_points = np.frombuffer(
        flatten(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]

    lcp = np.minimum(lengths, np.append(0, lengths)[:-1])
    rows = segment_ids(lcp)
    positions = concat_ranges(0, lcp)
    differs = (
        code_points[starts[rows] + positions]
        != code_points[starts[rows - 1] + positions]
    )
    np.minimum.at(lcp, rows[differs], positions[differs])

    node_counts = lengths - lcp
    characters = (
        code_points[concat_ranges(starts + lcp, node_counts)]
        .tobytes()
        .decode("utf-32-le")
    )
    return Trie(
        characters,
        concat_ranges(lcp + 1, node_counts),
        (np.cumsum(node_counts) - 1)[np.argsort(order)],
    )


class UnigramScorer:
    """Finds the minimum-cost segmentation of each prefix in a trie, given the piece scores."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        costs = {
            piece: round(-score / SCORE_UNIT) << _COUNT_BITS
            for piece, score in scores.items()
        }
        self._unknown = max(costs.values()) + (
            round(UNKNOWN_PENALTY / SCORE_UNIT) << _COUNT_BITS
        )
        self._byte_fallback = byte_fallback
        self._characters = {piece for piece in costs if len(piece) == 1}
        # Map every piece prefix to the (length, cost) of each piece that is a suffix of it.
        self._stems = {}
        for prefix in {piece[:end] for piece in costs for end in range(len(piece) + 1)}:
            suffixes = (prefix[start:] for start in range(len(prefix)))
            self._stems[prefix] = tuple(
                (len(s), costs[s] + 1) for s in suffixes if s in costs
            )

    def at_terminals(self, trie: Trie) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token count and cost, using one Viterbi step per node."""
        prefixes = self._stems
        vocab_chars = self._characters
        node_costs = []
        # Per depth on the current path: the best cost, and the longest suffix that starts a piece.
        path_costs = [0] * (trie.depths.max(initial=0) + 1)
        path_prefixes = [""] * len(path_costs)
        for character, depth in zip(trie.characters, trie.depths.tolist()):
            prefix = path_prefixes[depth - 1] + character
            while (matches := prefixes.get(prefix)) is None:
                prefix = prefix[1:]
            best = None
            if character not in vocab_chars:
                num_tokens = len(character.encode()) if self._byte_fallback else 1
                best = path_costs[depth - 1] + self._unknown + num_tokens
            for length, cost in matches:
                cost += path_costs[depth - length]
                if best is None or cost < best:
                    best = cost
            path_costs[depth], path_prefixes[depth] = best, prefix
            node_costs.append(best)
        packed = np.array(
            [node_costs[node] for node in trie.terminals.tolist()], object
        )
        return (packed % 2**_COUNT_BITS).astype(np.int64), (
            packed >> _COUNT_BITS
        ).astype(np.int64)


def _count_batch_tokens(
    model: SentencePieceProcessor, scorer: UnigramScorer, texts: pa.Array
) -> tuple:
    raw = texts.cast(pa.large_binary()).to_pylist()
    normalized = (
        model.normalize((text or b"").decode(errors="replace")) for text in raw
    )
    data, offsets = flatten(
        pa.array(text.replace(_SPACE_MARK, " ") for text in normalized)
    )
    is_space = data == SPACE
    pretokens, codes, bounds = split_distinct_pretokens(
        data, offsets, is_space & ~np.roll(is_space, 1)
    )

    per_pretoken = scorer.at_terminals(build_trie(pretokens))
    counts, costs = (
        np.diff(lengths_to_offsets(values[codes])[bounds]) for values in per_pretoken
    )
    return np.diff(bounds), counts, -costs * SCORE_UNIT
