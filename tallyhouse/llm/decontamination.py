"""Detect n-gram overlap between documents and benchmark items to keep test data out of training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from tallyhouse.llm.frames import add_columns, text_or_empty
from tallyhouse.llm.words import WordBuffer, extract_words
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.sources.scratch import stage

_CONTAMINATION_SCHEMA = (
    "n_words BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>"
)


def extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 10) -> DataFrame:
    """Return distinct pairs of ``item_id`` and ``window``, a space-separated word n-gram.

    An item with fewer than ``ngram_size`` words yields one n-gram; one with no words yields none.
    """
    ngrams_lambda = f"""
        words -> transform(
            sequence(1, greatest(size(words) - {ngram_size - 1}, 1)),
            start -> array_join(slice(words, start, {ngram_size}), ' '))"""
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_words(text_or_empty()).alias("w")
    )
    ngrams = F.explode(F.expr(f"transform(array(w), {ngrams_lambda})[0]")).alias(
        "window"
    )
    return items.select("item_id", ngrams).filter("window <> ''").distinct()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    table_bytes: int = 32 * 1024**2,
) -> DataFrame:
    """Search every document for all n-grams of ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``hit_words``, the zero-based positions of the words covered by any match;
    ``item_ids``, the items with a matching n-gram, sorted as strings; and ``contaminated``.
    Matching ignores ASCII case, punctuation and whitespace, and is exact rather than hash-based.

    Rows are checked independently, so duplicate rows and null ids need no special handling. Null
    and empty texts are never contaminated. Item ids are deduplicated, and an item with a null id
    still matches but is omitted from ``item_ids``.

    The corpus is never shuffled: the lookup tables are shipped to the executors. Their size is
    computed first, and a benchmark with more than ``table_bytes`` of n-grams is hash-partitioned
    into shards of about that size, with one pass over the corpus per shard.
    """
    ngrams = stage(extract_benchmark_ngrams(benchmark, ngram_size), "benchmark-windows")
    total_bytes = ngrams.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "window", "item_id")))
    ).first()[0]
    num_shards = (total_bytes or 0) // table_bytes + 1

    column_types = {"hit_words": "ARRAY<BIGINT>", "item_ids": "ARRAY<STRING>"}
    result = docs.withColumns(
        {name: F.array().cast(dtype) for name, dtype in column_types.items()}
    )
    for shard_id in range(num_shards):
        if shard_id:
            result = stage(result, "partly-searched")
        shard = ngrams.filter(
            F.pmod(F.xxhash64("window", "item_id"), F.lit(num_shards)) == shard_id
        )
        patterns = shard.selectExpr("concat(' ', window, ' ') AS pattern", "item_id")
        matcher = _NgramMatcher(patterns.toArrow())
        result = add_columns(
            result, ["text", "hit_words", "item_ids"], _CONTAMINATION_SCHEMA, matcher
        )
    return result.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": F.size("hit_words") > 0,
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain a ``benchmark`` n-gram, leaving the rest unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    flagged = find_contamination(wrapped, benchmark, ngram_size)
    return flagged.filter("NOT contaminated").select("row.*")


class _NgramMatcher:
    """Matches texts against one shard of n-grams and merges the hits with earlier passes."""

    def __init__(self, windows: pa.Table):
        patterns = windows["pattern"].combine_chunks().dictionary_encode()
        pattern_ids = patterns.indices.to_numpy()
        self._search = WuManber(patterns.dictionary)
        self._items = windows["item_id"].combine_chunks().take(np.argsort(pattern_ids))
        self._item_counts = np.bincount(pattern_ids)
        self._first_items = lengths_to_offsets(self._item_counts)

    def __call__(
        self, texts: pa.Array, hit_words: pa.ListArray, item_ids: pa.ListArray
    ) -> tuple:
        words = WordBuffer(texts)
        starts, pattern_ids = self._search.find(words.data)
        start_words = np.searchsorted(words.starts, starts)
        end_words = np.searchsorted(
            words.starts, starts + self._search.lengths[pattern_ids]
        )
        rows = np.searchsorted(words.offsets, start_words, "right") - 1
        return (
            np.diff(words.offsets),
            _merge_hits(
                hit_words,
                concat_ranges(start_words, end_words - start_words),
                words.offsets,
            ),
            self._with_items(item_ids, rows, pattern_ids),
        )

    def _with_items(
        self, existing: pa.ListArray, rows: np.ndarray, pattern_ids: np.ndarray
    ) -> pa.Array:
        rows, pattern_ids = np.unique(np.stack([rows, pattern_ids]), axis=1)
        counts = self._item_counts[pattern_ids]
        items = self._items.take(concat_ranges(self._first_items[pattern_ids], counts))
        rows = np.append(
            existing.value_parent_indices().to_numpy(), np.repeat(rows, counts)
        )
        items = pa.concat_arrays([existing.flatten().cast(items.type), items])
        return to_list_array(
            items.take(np.argsort(rows)), np.bincount(rows, minlength=len(existing))
        )


def _merge_hits(
    existing: pa.ListArray, hits: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Merge ``hits``, given as batch-wide word indices, into each text's list of word positions."""
    existing_hits = (
        existing.flatten().to_numpy()
        + offsets[existing.value_parent_indices().to_numpy()]
    )
    hits = np.union1d(existing_hits, hits)
    counts = np.diff(np.searchsorted(hits, offsets))
    return to_list_array(hits - np.repeat(offsets[:-1], counts), counts)
