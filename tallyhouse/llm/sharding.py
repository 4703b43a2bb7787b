"""Shuffle a corpus into shards with equal row counts, using a two-pass external shuffle.

The first pass assigns rows to small buckets by a seeded hash. The second permutes each bucket
with a Fisher-Yates shuffle. Concatenating the buckets gives a uniform permutation of the corpus,
which is split into shards. Everything runs in Spark SQL, and the rows cross the network once.

Adjacent buckets are partitioned together as key ranges (the ``stretch`` column). Each task writes
only to the few shards that its ranges overlap, so the file count is at most ranges plus shards,
rather than tasks times shards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.scattering import assign_shuffle_keys
from tallyhouse.sources.scratch import stage

# Keep buckets small: SQL arrays are immutable, so every swap copies the whole permutation.
BUCKET_ROWS = 256
BUCKET_BYTES = 16 * 1024**2
KEY_RANGE_BYTES = 64 * 1024**2
# Key ranges are hash-partitioned, so many small ranges balance better than a few large ones.
KEY_RANGES_PER_PARTITION = 32


def fisher_yates(count: Column, *seeds: Column) -> Column:
    """Return a seeded Fisher-Yates permutation of ``0 .. count - 1``."""

    def swap(permutation: Column, step: Column) -> Column:
        return F.transform(
            permutation,
            lambda value, index: F.when(
                index == step["last"], permutation[step["drawn"]]
            )
            .when(index == step["drawn"], permutation[step["last"]])
            .otherwise(value),
        )

    def sample_swap(last_index: Column) -> Column:
        swap_index = F.pmod(F.xxhash64(*seeds, last_index), last_index + 1).cast("int")
        return F.struct(last_index.alias("last"), swap_index.alias("drawn"))

    indices = F.sequence(F.lit(0), count.cast("int") - 1)
    return F.aggregate(F.transform(F.reverse(indices), sample_swap), indices, swap)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Add ``shard``, in ``[0, num_shards)``, and ``slot``, the row's zero-based index in its shard.

    Shard sizes differ by at most one row. The order depends on the seed, ids and texts, not on the
    input partitioning, so duplicate texts are distributed like any other rows, as are null ids and
    texts. Rows with the same id and text each get their own slot; small groups of them share a
    bucket, while large groups are salted across buckets.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df, sizes_df = assign_shuffle_keys(docs, seed)
    total_rows, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(total_rows // bucket_rows, (total_bytes or 0) // BUCKET_BYTES) + 1
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        (total_bytes or 0) // KEY_RANGE_BYTES + 1,
        num_partitions * KEY_RANGES_PER_PARTITION,
    )
    bucket_expr = f"pmod(scatter, {num_buckets}L)"
    partition_cols = {
        "bucket": F.expr(bucket_expr),
        "stretch": F.expr(f"{bucket_expr} * {num_ranges} DIV {num_buckets}"),
    }

    offsets_df = _compute_range_offsets(
        sizes_df.withColumns(partition_cols).groupBy("stretch").count(), num_ranges
    )
    permuted_df = _permute_buckets(
        keyed_df.withColumns(partition_cols).join(offsets_df, "stretch"), seed
    )

    total_rows = max(total_rows, 1)
    shard = F.expr(f"CAST(position * {num_shards} DIV {total_rows} AS INT)").alias(
        "shard"
    )
    slot = F.expr(
        f"position - (shard * {total_rows}L + {num_shards - 1}) DIV {num_shards}"
    ).alias("slot")
    retained_names = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    columns = [F.col("row")[name].alias(name) for name in retained_names]
    return permuted_df.select("*", shard).select(*columns, "shard", slot)


def write_shards(
    docs: DataFrame, path: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the shuffled corpus to the new directory ``path`` and read it back.

    Each shard is a ``shard=<n>`` partition directory of Parquet files, each sorted by ``slot``.
    """
    sharded_df = shuffle_into_shards(docs, num_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _compute_range_offsets(counts: DataFrame, num_ranges: int) -> DataFrame:
    """Compute the ``start`` offset of each key range.

    Uses a two-level prefix sum, so no window sums more than about ``sqrt(num_ranges)`` rows.
    """
    counts = counts.withColumn(
        "tier", F.expr(f"stretch DIV {int(num_ranges**0.5) + 1}")
    )
    offset_in_tier = F.sum("count").over(
        Window.partitionBy("tier").orderBy("stretch")
    ) - F.col("count")
    tier_offset = F.sum("rows").over(Window.orderBy("tier")) - F.col("rows")
    tier_counts_df = counts.groupBy("tier").agg(F.sum("count").alias("rows"))
    offsets_df = counts.join(
        tier_counts_df.select("tier", tier_offset.alias("before")), "tier"
    )
    return stage(
        offsets_df.select("stretch", (F.col("before") + offset_in_tier).alias("start")),
        "starts",
    )


def _permute_buckets(df: DataFrame, seed: int) -> DataFrame:
    """Assign each row its global ``position`` in the shuffled corpus.

    The permutation is generated on each bucket's first row and forward-filled to the other rows.
    """
    range_window = Window.partitionBy("stretch").orderBy("bucket", "scatter")
    bucket_window = Window.partitionBy("stretch", "bucket").orderBy("scatter")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_idx = F.col("arrival")
    first_row_permutation = F.when(
        row_idx == 0, fisher_yates(F.col("count"), F.lit(seed), F.col("bucket"))
    )
    permutation = F.last("order", ignorenulls=True).over(running_window)
    return (
        df.withColumn("place", F.row_number().over(range_window) - 1)
        .withColumns(
            {
                "arrival": F.row_number().over(bucket_window) - 1,
                "count": F.count("*").over(full_window),
            }
        )
        .withColumn("order", first_row_permutation)
        .select(
            "row",
            (F.col("start") + F.col("place") - row_idx + permutation[row_idx]).alias(
                "position"
            ),
        )
    )
