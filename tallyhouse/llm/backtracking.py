"""Byte-pair encoding in linear time, without performing any merges.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is
compatible: re-encoding the pair's text yields the same two tokens. The encoder picks the longest
compatible token at each position and backtracks from dead ends. Only one such sequence reaches
any position, so a position marked as a dead end is never retried.
"""

import math
from collections.abc import Iterable, Mapping

import ahocorasick

_NONE = -1
_PAIR_CACHE_SIZE = 1 << 19


class BacktrackingEncoder:
    """BPE encoder equivalent to applying ``merges`` to single-character ``vocabulary`` tokens."""

    def __init__(
        self, vocabulary: Mapping[str, int], merges: Iterable[tuple[str, str]]
    ):
        self._size = max(vocabulary.values()) + 1
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        # For each token, the (rank, left, right) of the merge that produces it.
        self._origins = [(_NONE, _NONE, _NONE)] * self._size

        tokens = {text: token for text, token in vocabulary.items() if len(text) == 1}
        defined = set(tokens)
        for rank, (left, right) in enumerate(merges):
            if left not in defined or right not in defined:
                raise ValueError(
                    f"Merge {rank} uses a token that no earlier merge makes."
                )
            defined.add(left + right)
            # A merge is unreachable if an earlier one always crosses the boundary of its two parts.
            if (
                left in tokens
                and right in tokens
                and self._stay_apart(tokens[left], tokens[right])
            ):
                token = tokens[left + right] = vocabulary[left + right]
                self._origins[token] = rank, tokens[left], tokens[right]
                self._merge_ranks[tokens[left] * self._size + tokens[right]] = rank

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths, self._next_shorter = [0] * self._size, [_NONE] * self._size
        for text, token in tokens.items():
            self._automaton.add_word(text, token)
            self._lengths[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._next_shorter[token] = next(
                (tokens[p] for p in prefixes if p in tokens), _NONE
            )
        self._automaton.make_automaton()

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, undoing merges in reverse rank order."""
        rank_limit = math.inf
        while self._merge_ranks.get(left * self._size + right, math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank != _NONE:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        # Matches are ordered by end position, so the last match for each start is the longest.
        longest_match = [_NONE] * (len(word) + 1)
        for last_index, token in self._automaton.iter(word):
            longest_match[last_index + 1 - lengths[token]] = token

        tokens: list[int] = []
        is_dead_end = bytearray(len(word) + 1)
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NONE:
                if not tokens:
                    raise ValueError(f"The vocabulary cannot spell {word!r}.")
                is_dead_end[position] = True
                position -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
                continue
            end = position + lengths[token]
            is_valid = not is_dead_end[end]
            if is_valid and tokens:
                pair_key = tokens[-1] * self._size + token
                is_valid = pair_cache.get(pair_key)
                if is_valid is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_shorter[token]
        return tokens
