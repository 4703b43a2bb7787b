"""Seeded shuffle keys that distribute a corpus evenly, even when it has many duplicate rows.

Hashing id and text would send all duplicates of a row to one task, and random keys would change
when a lost task is recomputed. Instead, rows with skewed keys are numbered once in a staged table,
and the row number is used to salt the hash.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.bloom import BlockedBloomFilter
from tallyhouse.llm.frames import text_or_empty
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import stage, stage_and_measure

# Duplicate rows may share a key as long as they stay within both limits.
SHARING_ROWS = 16
SHARING_BYTES = 1024**2


class ShuffleKeyedRows(NamedTuple):
    """``rows`` holds each input ``row`` as a struct, its shuffle key ``scatter`` and text ``size``.

    ``sizes`` holds only ``scatter`` and ``size``, and is cheap to read.
    """

    rows: DataFrame
    sizes: DataFrame


def assign_shuffle_keys(docs: DataFrame, seed: int = 0) -> ShuffleKeyedRows:
    """Assign each row a 64-bit shuffle key, independent of how ``docs`` is partitioned."""
    keyed_df = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("scatter"),
        F.octet_length(text_or_empty()).cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    sizes_df = stage(keyed_df.drop("row"), "sizes")
    is_skewed = F.expr(
        f"count(*) > {SHARING_ROWS} OR count(*) > 1 AND sum(size) > {SHARING_BYTES}"
    )
    skewed_keys_df = (
        sizes_df.groupBy("scatter").agg(is_skewed.alias("crowded")).filter("crowded")
    )
    skewed_keys_df, metrics = stage_and_measure(
        skewed_keys_df, "crowded-keys", some_key="max(scatter)"
    )
    if metrics["some_key"] is None:
        return ShuffleKeyedRows(keyed_df, sizes_df)

    # A Bloom filter false positive just gets a different key, so no exact join is needed.
    bloom = BlockedBloomFilter(skewed_keys_df, "scatter")
    skewed_df = bloom.passing(keyed_df).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    numbered_df = number_rows(
        stage(skewed_df, "repeated-rows"), ["scatter", "copy"], "number"
    )
    salted_df = numbered_df.withColumn("scatter", F.xxhash64("scatter", "number"))
    return ShuffleKeyedRows(
        *(
            bloom.cleared(df).union(salted_df.select(df.columns))
            for df in (keyed_df, sizes_df)
        )
    )
