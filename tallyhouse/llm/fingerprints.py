"""Bottom-k sketches of word shingles, implemented with Spark SQL functions only.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes. Sketches are mergeable,
and a set of fewer than ``k`` shingles is stored in full, so every estimate for such sets is exact.
Sketches are only comparable if they were built with the same ``k``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.words import extract_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
# Long texts are sketched in chunks of this many shingles, which are merged incrementally.
_SHINGLES_PER_CHUNK = 2048


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` or a lambda inside it refers to it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def build_sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Build the bottom-k sketch of a text.

    A text with fewer than ``shingle_words`` words has one shingle; a text with no words has none.
    """

    def sketch_words(words: Column) -> Column:
        last_start = F.greatest(F.size(words) - shingle_words, F.lit(0))

        def hash_shingle(start: Column) -> Column:
            # Equivalent to hashing the shingle as an array, but slice() would copy all the words.
            next_words = (
                F.get(words, start + offset) for offset in range(1, shingle_words)
            )
            return F.xxhash64(F.get(words, start), *next_words)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + (_SHINGLES_PER_CHUNK - 1), last_start),
            )
            return merge(acc, F.transform(starts, hash_shingle), k)

        empty = F.array().cast("ARRAY<BIGINT>")
        chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    return _let(extract_words(text), sketch_words)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def _apply_to_common_sample(
    left: Column, right: Column, k: int, func: Callable[..., Column]
) -> Column:
    """Truncate both sketches to the hash range they both fully cover, then apply ``func``."""
    cutoff = F.least(F.get(left, k - 1), F.get(right, k - 1), F.lit(2**63 - 1))

    def truncate(max_hash: Column) -> Column:
        return F.array(
            *(
                F.filter(sketch, lambda value: value <= max_hash)
                for sketch in (left, right)
            )
        )

    return _let(_let(cutoff, truncate), lambda samples: func(samples[0], samples[1]))


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sets. Two empty sets have similarity 1."""

    def estimate(a: Column, b: Column) -> Column:
        intersection_size = F.size(F.array_intersect(a, b))
        union_size = F.size(F.array_union(a, b))
        return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))

    return F.when(
        left.isNotNull() & right.isNotNull(),
        _apply_to_common_sample(left, right, k, estimate),
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query``'s shingles that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that none of
    ``query``'s hashes fall in the range its sketch covers.
    """

    def estimate(left: Column, right: Column) -> Column:
        return F.try_divide(
            F.array_size(F.array_intersect(left, right)), F.array_size(left)
        )

    return F.when(F.size(query) == 0, 1.0).otherwise(
        _apply_to_common_sample(query, reference, k, estimate)
    )


def estimate_cardinality(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality as ``k - 1`` over its k-th smallest hash, normalized to [0, 1]."""
    normalized_kth_hash = F.get(sketch, k - 1).cast("double") / 2.0**64 + 0.5
    return F.coalesce(
        F.try_divide(F.lit(k - 1), normalized_kth_hash),
        F.array_size(sketch).cast("double"),
    )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def with_sketch(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "sketch",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Add the sketch of ``text_col`` as ``output_col``, without a shuffle.

    Texts with the same word sequence get the same sketch. Null texts and texts with no words get
    an empty sketch.
    """
    return docs.withColumn(output_col, build_sketch(F.col(text_col), k))


def merge_sketches(df: DataFrame, *group_cols: str, k: int = SKETCH_SIZE) -> DataFrame:
    """Merge the ``sketch`` column per group, such as a source or a document split across rows.

    Each task emits only its ``k`` smallest hashes per group, so groups can be arbitrarily large.
    Null keys form their own group, and null sketches are treated as empty.
    """
    hashes = df.select(
        F.struct(*group_cols).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
    )
    bottom_k = hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= k)
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")
