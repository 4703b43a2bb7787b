"""Frequent itemset mining for products that customers buy together.

Itemsets grow one product per level using Count Distribution (Agrawal and Shafer, TKDE 1996): each
task counts the current candidates in its own partition, and only the counts are shuffled. A
basket's pairs or subsets are never enumerated, and memory does not grow with the number of baskets.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage

_CANDIDATES_PER_STEP = 2048


def frequent_product_sets(
    sales: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(2, 1000),
    candidates_per_pass: int = 1_000_000,
) -> DataFrame:
    """Return all frequent itemsets of two or more products, with exact basket counts.

    A basket is what one customer bought on one day, so its size is bounded by the catalogue. Each
    pass counts at most ``candidates_per_pass`` candidates; larger levels take multiple passes.
    """
    baskets = (
        sales.filter("qty > 0")
        .groupBy("cust_id", "txn_date")
        .agg(F.collect_set("prod_id").alias("items"))
    )
    baskets = stage(baskets.select("items"), "baskets")
    total_baskets = baskets.count()
    is_frequent = F.col("freq") >= max(
        min_baskets, math.ceil(min_support * total_baskets)
    )

    singletons = baskets.filter("size(items) >= 2").selectExpr(
        "explode(items) AS prod_id"
    )
    singletons = (
        singletons.groupBy("prod_id")
        .count()
        .selectExpr("array(prod_id) AS items", "count AS freq")
    )
    itemset_dfs = []
    level = [singletons.filter(is_frequent)]
    while level:
        itemset_dfs += level
        batches = batched(
            _generate_candidates(reduce(DataFrame.union, level)), candidates_per_pass
        )
        batch_counts = (
            _count_candidates(baskets, np.array(candidates)) for candidates in batches
        )
        level = [
            stage(counts.filter(is_frequent), "frequent-sets")
            for counts in batch_counts
        ]

    frequent_itemsets = reduce(DataFrame.union, itemset_dfs[1:], singletons.limit(0))
    return frequent_itemsets.selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS prod_ids",
        "size(items) AS set_size",
        "freq AS basket_count",
        f"try_divide(freq, {total_baskets}L) AS support",
    )


def _generate_candidates(level: DataFrame) -> Iterator[tuple]:
    """Yield the union of each pair of sorted itemsets that differ only in their last product."""
    prefix_groups = level.groupBy(F.expr("slice(items, 1, size(items) - 1)")).agg(
        F.expr("sort_array(collect_list(element_at(items, -1)))")
    )
    for prefix, last_items in prefix_groups.toLocalIterator():
        yield from ((*prefix, *pair) for pair in combinations(last_items, 2))


def _count_candidates(baskets: DataFrame, candidates: np.ndarray) -> DataFrame:
    """Count the baskets containing each candidate by intersecting per-product basket bitmaps."""
    (products, itemsets), size = (
        np.unique(candidates, return_inverse=True),
        candidates.shape[1],
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(itemsets), np.int64)
        for batch in batches:
            items = batch.column("items")
            product_idx = pc.index_in(items.flatten(), pa.array(products)).fill_null(
                len(products)
            )
            incidence = np.zeros(
                (len(products) + 1, math.ceil(len(items) / 64) * 64), bool
            )
            incidence[
                product_idx.to_numpy(), items.value_parent_indices().to_numpy()
            ] = True
            bitmaps = np.packbits(incidence, axis=1).view(np.uint64)
            for start in range(0, len(itemsets), _CANDIDATES_PER_STEP):
                chunk = slice(start, start + _CANDIDATES_PER_STEP)
                intersection = np.bitwise_and.reduce(bitmaps[itemsets[chunk]], axis=1)
                counts[chunk] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        matched = pa.FixedSizeListArray.from_arrays(
            products[itemsets[counts > 0]].ravel(), size
        )
        yield pa.record_batch(
            {"items": matched.cast(pa.list_(pa.int64())), "freq": counts[counts > 0]}
        )

    return (
        baskets.filter(f"size(items) >= {size}")
        .mapInArrow(count_partition, "items ARRAY<BIGINT>, freq BIGINT")
        .groupBy("items")
        .agg(F.sum("freq").alias("freq"))
    )
