"""Cluster near-duplicates by the probability Jaccard similarity of their weighted word shingles.

Exact duplicates are collapsed into one node. ProbMinHash signatures are split into LSH bands, and
nodes that match in a band share a bucket. Buckets are never expanded into all pairs. Members are
first verified against a single pivot, which resolves almost every bucket regardless of size.
Members still in different clusters then go through an exact similarity join, so that no edge
between them is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.frames import (
    add_columns,
    split_batches,
    digest,
    row_key,
    text_or_empty,
)
from tallyhouse.llm.prefix_filter import PrefixIndex
from tallyhouse.llm.probminhash import (
    hash_bands,
    probability_jaccard,
    compute_signatures,
    extract_weighted_shingles,
)
from tallyhouse.operators.components import IncrementalComponents
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# Similarities are floating-point sums, so one that equals the threshold may round to just below it.
_ROUNDING_TOLERANCE = 1e-9


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_rows: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``class_id``, ``class_size`` and ``keep`` for each input row.

    Two documents are linked if their texts are equal or their exact similarity is at least
    ``threshold``, and each cluster is a connected component. ``class_id`` is the cluster's smallest
    ``doc_id``, and ``keep`` flags that document. With the default bands, the false negative rate is
    1 in 17,000 at similarity 0.8 and 1 in 30 billion at 0.9.

    A text with no words, including null, is linked only to equal texts. Null ids sort last. Rows
    with the same id and text all count towards ``class_size`` and get the same result.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    keyed = texts.withColumns({"row_key": row_key(), "digest": digest(F.col("text"))})
    bucket_fn = partial(
        _compute_lsh_buckets,
        shingle_words=shingle_words,
        bands=bands,
        band_rows=band_rows,
    )
    doc_buckets = add_columns(
        keyed, ["text"], "buckets ARRAY<BIGINT>", bucket_fn, dropped=["text"]
    )
    doc_buckets = stage(doc_buckets, "signatures")
    first_doc = F.min(
        F.struct(F.isnull("doc_id").alias("last"), "doc_id", "row_key")
    ).alias("first")
    nodes = stage(
        doc_buckets.groupBy("digest")
        .agg(
            first_doc, F.count("*").alias("copies"), F.first("buckets").alias("buckets")
        )
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-texts",
    )
    components = _cluster_nodes(
        nodes, texts, threshold - _ROUNDING_TOLERANCE, shingle_words
    )

    labelled = stage(components.label(nodes.drop("buckets")), "labelled-texts")
    clusters = labelled.groupBy("class").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("class_size")
    )
    clusters = stage(clusters.filter("class_size > 1"), "classes")
    assignments = stage(
        lookup(labelled.select("digest", "class"), clusters, "class", "inner"),
        "grouped",
    )
    is_singleton = F.col("class_size").isNull()
    return lookup(doc_buckets.drop("buckets"), assignments, "digest").select(
        "doc_id",
        "row_key",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (is_singleton | (F.col("row_key") == F.col("leader.row_key"))).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Deduplicate ``docs``, returning each cluster's row with the smallest ``doc_id`` unchanged.

    A Bloom filter lets documents without duplicates skip the shuffle; only the rest are shuffled.
    """
    members = cluster_near_duplicates(docs, threshold).filter("class_size > 1")
    members = stage(
        members.select("doc_id", "row_key", "keep").distinct(), "class-members"
    )
    bloom = BlockedBloomFilter(members, "doc_id")
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    candidates = bloom.passing(rows).select(row_key().alias("row_key"), "row")
    duplicates = members.filter("NOT keep")
    deduplicated = candidates.dropDuplicates(["row_key"]).join(
        duplicates, "row_key", "left_anti"
    )
    return bloom.cleared(rows).select("row.*").union(deduplicated.select("row.*"))


def _compute_lsh_buckets(
    texts: pa.Array, shingle_words: int, bands: int, band_rows: int
) -> tuple:
    shingles = extract_weighted_shingles(texts, shingle_words)
    buckets = hash_bands(compute_signatures(shingles, bands * band_rows), bands)
    has_words = np.diff(shingles.offsets) > 0
    return (to_list_array(buckets[has_words].ravel(), has_words * bands),)


def _cluster_nodes(
    nodes: DataFrame, docs: DataFrame, threshold: float, shingle_words: int
) -> IncrementalComponents:
    node_buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    pivots = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    pivots = stage(pivots.filter("size > 1").drop("size"), "shared-buckets")
    candidates = BlockedBloomFilter(pivots, "bucket").passing(node_buckets)
    members = stage(lookup(candidates, pivots, "bucket", "inner"), "bucket-members")
    non_pivots = members.filter("node <> pivot")

    texts = _lookup_node_texts(nodes.join(members, "node", "left_semi"), docs)
    verify = partial(
        _verify_pairs, texts=texts, threshold=threshold, shingle_words=shingle_words
    )

    components = IncrementalComponents()
    components.link(
        verify(
            stage(non_pivots.selectExpr("pivot AS a", "node AS b").distinct(), "pairs")
        )
    )

    mixed_buckets = (
        components.label(non_pivots)
        .groupBy("bucket")
        .agg(F.expr("min(class) < max(class) AS mixed"))
    )
    mixed_buckets = stage(mixed_buckets.filter("mixed"), "mixed-buckets")
    unresolved = lookup(non_pivots, mixed_buckets, "bucket", "left_semi")
    unresolved = stage(texts.join(unresolved, "node", "left_semi"), "unsettled-texts")
    if not unresolved.isEmpty():
        for pairs in PrefixIndex(unresolved, threshold, shingle_words).open_pairs(
            components
        ):
            components.link(verify(pairs, texts=unresolved))
    return components


def _lookup_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the ``text`` of each ``node``, pruning rows with a Bloom filter before the shuffle."""
    node_keys = stage(
        nodes.select("node", "first.doc_id", "first.row_key"), "candidates"
    )
    candidates = BlockedBloomFilter(node_keys, "doc_id").passing(docs)
    texts = candidates.select(row_key().alias("row_key"), "text").dropDuplicates(
        ["row_key"]
    )
    return stage(
        texts.join(node_keys, "row_key").select("node", "text"), "candidate-texts"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return the ``pairs`` (``a``, ``b``) whose exact similarity is at least ``threshold``."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(split_batches(batches, "text_a"), "text_b"):
            a = extract_weighted_shingles(chunk["text_a"], shingle_words)
            b = extract_weighted_shingles(chunk["text_b"], shingle_words)
            similarities = (
                probability_jaccard(a.of(i), b.of(i)) for i in range(len(chunk))
            )
            yield chunk.select(["a", "b"]).filter(
                [value >= threshold for value in similarities]
            )

    joined = lookup(pairs, texts.toDF("b", "text_b"), "b", "inner")
    joined = lookup(joined, texts.toDF("a", "text_a"), "a", "inner", keys_like=pairs)
    return joined.mapInArrow(filter_similar, "a BIGINT, b BIGINT")
