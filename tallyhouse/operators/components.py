"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration rehashes the nodes and merges each one into the lowest-hash node connected to it
within any task's edges. Regardless of its shape, the graph shrinks by a constant factor in
expectation, so a chain of n nodes takes about log n iterations. Fully contracted components leave
the working set immediately.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup, estimate_size_bytes
from tallyhouse.sources.scratch import stage, stage_and_measure

# Maximum number of Arrow batches of edges that a task holds in memory at a time.
_BATCHES_PER_STEP = 200
_TASK_BYTES = 8 * 1024 * 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected ``edges`` (``a``, ``b``).

    A component's label is one of its nodes. Nodes with only self-loops are excluded.
    """
    merges: list[DataFrame] = []
    for iteration in count():
        edges, metrics = stage_and_measure(
            edges.filter("a <> b"), "edges", some_node="max(a)"
        )
        if metrics["some_node"] is None:
            break
        merges.append(stage(_choose_targets(edges, iteration), "merges"))
        contracted = lookup(edges, merges[-1].toDF("a", "new_a"), "a")
        contracted = lookup(
            contracted, merges[-1].toDF("b", "new_b"), "b", keys_like=edges
        )
        contracted = contracted.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = contracted.distinct()

    # Later iterations are smaller, so applying the merges in reverse keeps the lookup side small.
    labels = merges.pop() if merges else edges.toDF("node", "component")
    for earlier_labels in reversed(merges):
        labels = stage(_propagate_labels(earlier_labels, labels), "labels")
    return labels


def _propagate_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    joined = lookup(
        earlier_labels, later_labels.toDF("component", "later"), "component"
    )
    return joined.selectExpr("node", "coalesce(later, component) AS component")


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's merge target: the lowest-hash node in its task-local components.

    The hash is one-to-one on 64-bit keys, so there are no ties. Small files are coalesced because
    more edges per task means fewer iterations.
    """
    return (
        edges.coalesce(estimate_size_bytes(edges) // _TASK_BYTES + 1)
        .selectExpr("a", "b", f"xxhash64({seed}, a) AS x", f"xxhash64({seed}, b) AS y")
        .mapInArrow(
            _find_local_components, "node BIGINT, target BIGINT, target_hash BIGINT"
        )
        .groupBy("node")
        .agg(F.expr("min_by(target, target_hash) AS component"))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges: link roots to lower roots, then compress paths."""
    for chunk in batched(batches, _BATCHES_PER_STEP):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        hashes, first_idx, endpoints = np.unique(
            np.append(hash_a, hash_b), return_index=True, return_inverse=True
        )
        nodes = np.append(a, b)[first_idx]
        endpoints = endpoints.reshape(2, -1)
        roots = np.arange(len(hashes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch(
            {"node": nodes, "target": nodes[roots], "target_hash": hashes[roots]}
        )


class IncrementalComponents:
    """Connected components updated as edges are added. An isolated node is its own component."""

    def __init__(self) -> None:
        self._labels: DataFrame | None = None

    def label(
        self, df: DataFrame, node_col: str = "node", output_col: str = "class"
    ) -> DataFrame:
        """Add ``output_col`` with the representative node of each ``node_col`` value's component."""
        if self._labels is None:
            return df.withColumn(output_col, F.col(node_col))
        labelled = lookup(df, self._labels.toDF(node_col, output_col), node_col)
        return labelled.withColumn(output_col, F.coalesce(output_col, node_col))

    def link(self, edges: DataFrame) -> None:
        """Merge the components connected by ``edges`` (``a``, ``b``)."""
        if self._labels is None:
            self._labels = connected_components(edges)
            return
        edges, metrics = stage_and_measure(edges, "new-edges", some_node="max(a)")
        if metrics["some_node"] is not None:
            labelled_edges = self.label(
                self.label(edges, "a", "class_a"), "b", "class_b"
            )
            merges = connected_components(
                labelled_edges.selectExpr("class_a AS a", "class_b AS b")
            )
            new_nodes = merges.join(self._labels, "node", "left_anti")
            self._labels = stage(
                _propagate_labels(self._labels, merges).unionByName(new_nodes), "labels"
            )


def with_groups(
    members: DataFrame, key: str, node_col: str, edges: DataFrame, *detail_cols: str
) -> DataFrame:
    """Add ``group_size`` and a ``leader`` struct: the group's lowest ``key`` and its ``detail_cols``.

    Members share a group if their ``node_col`` values are equal or connected by ``edges``.
    """
    labels = connected_components(edges).toDF(node_col, "component")
    labelled = lookup(members, labels, node_col).withColumn(
        "component", F.coalesce("component", node_col)
    )
    labelled = stage(labelled, "labelled-members")
    groups = labelled.groupBy("component").agg(
        F.min(F.struct(key, *detail_cols)).alias("leader"),
        F.expr("count(*) AS group_size"),
    )
    return lookup(labelled, groups, "component").drop("component")
