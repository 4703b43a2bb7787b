"""Exact similarity join with prefix filtering, for texts that often share only a common passage.

Shingles are sorted by ascending frequency. Two similar texts have a first shared shingle, and
everything before it is unshared. Define *odds* as a text's prefix weight (before that shingle)
divided by its suffix weight (from that shingle on). Their similarity is then at most
1 / (1 + odds + other odds). A text is therefore indexed only under shingles where its odds are
still small, so a common passage produces almost no index entries.
If one text has more suffix shingles than the other, the surplus is also unshared and raises its
odds. This prunes the heavily edited members of a large group of near-duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.frames import split_batches, compute_histogram
from tallyhouse.llm.probminhash import extract_weighted_shingles
from tallyhouse.operators.components import IncrementalComponents
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage, stage_and_measure

# Shingle frequencies use 2 ** 22 counters. Any ordering gives exact results, so hash collisions
# only make pruning less effective.
_COUNTER_BITS = 22
_GROWTH_FACTOR = 32
# passed: prefix weight; remaining: suffix weight; ahead: number of distinct shingles in the suffix.
_INDEX_SCHEMA = (
    "shingle BIGINT, node BIGINT, passed BIGINT, remaining BIGINT, ahead BIGINT"
)


class PrefixIndex:
    """Inverted index over the shingle prefixes of ``texts`` (``node``, ``text``).

    Any two texts with a similarity of at least ``threshold`` share an index key.
    """

    def __init__(self, texts: DataFrame, threshold: float, shingle_words: int):
        def compute_bins(chunk: pa.RecordBatch) -> np.ndarray:
            return _counter_indices(
                extract_weighted_shingles(chunk["text"], shingle_words).hashes
            )

        self._slack = 1 / threshold - 1
        counts = compute_histogram(texts, compute_bins, 1 << _COUNTER_BITS).astype(
            np.float32
        )
        index_fn = partial(
            _generate_prefix_entries,
            counts=counts,
            slack=self._slack,
            shingle_words=shingle_words,
        )
        entries = stage(texts.mapInArrow(index_fn, _INDEX_SCHEMA), "prefixes")
        self._entries = entries.selectExpr("*", "passed / remaining AS odds")

    def open_pairs(self, components: IncrementalComponents) -> Iterator[DataFrame]:
        """Yield rounds of candidate pairs (``a``, ``b``) whose nodes are in different components.

        The caller links matching pairs between rounds. For each shingle, entries outside its
        largest component are paired with its lowest-odds entry and a few other pivots, then with
        32 times as many, and so on until all entries are covered. Entries that join the largest
        component stop probing, so a large group of near-duplicates yields few pairs.
        """
        entries, entry_stats = stage_and_measure(
            self._open_entries(components), "open", last_turn="max(turn)"
        )
        for round_index in range(
            0 if entry_stats["last_turn"] is None else entry_stats["last_turn"] + 1
        ):
            labelled = components.label(entries)
            pivots = labelled.filter(F.col("turn") == round_index).alias("pivot")
            probes = components.label(labelled, "home", "home_class").filter(
                "class <> home_class"
            )
            odds = _min_mismatch_ratio("pivot", "outsider") + _min_mismatch_ratio(
                "outsider", "pivot"
            )
            node_cols = "pivot.node, outsider.node"
            pairs = (
                probes.alias("outsider")
                .join(pivots, "shingle")
                .filter(F.expr("pivot.class <> outsider.class") & (odds <= self._slack))
                .selectExpr(f"least({node_cols}) AS a", f"greatest({node_cols}) AS b")
            )
            pairs, pair_stats = stage_and_measure(
                pairs.distinct(), "pairs", some_node="max(a)"
            )
            if pair_stats["some_node"] is not None:
                yield pairs

    def _open_entries(self, components: IncrementalComponents) -> DataFrame:
        """Return entries that could still link two components, with their pivot round (``turn``)."""
        by_component = components.label(self._entries).groupBy("shingle", "class")
        by_component = by_component.agg(
            F.expr("count(*) AS size"),
            F.expr("min(struct(odds, node)) AS best"),
            F.expr("min(passed + ahead) AS shortest"),
            F.expr("max(remaining - ahead) AS repeats"),
        )
        shingle_stats = by_component.groupBy("shingle").agg(
            F.expr("sum(size) AS size"),
            F.expr("max_by(best.node, size) AS home"),
            F.expr("min(best) AS best"),
            F.expr("count(*) AS classes"),
            F.expr("min(shortest) AS shortest"),
            F.expr("max(repeats) AS repeats"),
        )
        shingle_stats = stage(shingle_stats.filter("classes > 1"), "mixed-shingles")
        random_rank = "pmod(xxhash64(node), 1000000007) / 1000000007 * size"
        round_expr = f"IF(node = best.node, 0, ceil(log({_GROWTH_FACTOR}, greatest({random_rank} / 4, 1)))) AS turn"
        entries = lookup(self._entries, shingle_stats, "shingle", "inner")
        min_other_odds = "greatest(best.odds, (shortest - ahead) / (repeats + ahead))"
        entries = entries.filter(F.expr(f"odds + {min_other_odds}") <= self._slack)
        return entries.selectExpr(
            "shingle", "node", "passed", "remaining", "ahead", "home", round_expr
        )


def _min_mismatch_ratio(alias: str, other_alias: str) -> Column:
    """Return a lower bound on ``alias``'s unshared-to-shared weight ratio against ``other_alias``."""
    surplus = f"greatest({alias}.ahead - {other_alias}.ahead, 0)"
    return F.expr(f"({alias}.passed + {surplus}) / ({alias}.remaining - {surplus})")


def _counter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _generate_prefix_entries(
    batches: Iterator[pa.RecordBatch],
    counts: np.ndarray,
    slack: float,
    shingle_words: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        shingles = extract_weighted_shingles(chunk["text"], shingle_words)
        row_ids = shingles.rows()
        frequencies = counts[_counter_indices(shingles.hashes)]
        order = np.lexsort((frequencies, row_ids))
        prefix_sums = lengths_to_offsets(shingles.weights[order])
        bounds = prefix_sums[shingles.offsets]
        prefix_sums, suffix_sums = (
            prefix_sums[:-1] - bounds[row_ids],
            bounds[row_ids + 1] - prefix_sums[:-1],
        )
        prefix_indices = np.flatnonzero(
            (prefix_sums / suffix_sums <= slack) & (frequencies[order] > 1)
        )
        yield pa.record_batch(
            {
                "shingle": shingles.hashes[order[prefix_indices]].view(np.int64),
                "node": chunk["node"].take(row_ids[prefix_indices]),
                "passed": prefix_sums[prefix_indices],
                "remaining": suffix_sums[prefix_indices],
                "ahead": shingles.offsets[row_ids[prefix_indices] + 1] - prefix_indices,
            }
        )
