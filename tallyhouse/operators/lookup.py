"""A many-to-one join that handles skewed join keys by broadcasting or salting."""

import math
import operator
import re
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage

# Sampling only determines which keys are salted; every row is still joined.
_SAMPLE_FRACTION = 0.02
# A key is salted if it alone would fill this fraction of a partition and has enough samples.
_HOT_KEY_THRESHOLD = 0.25
_HOT_KEY_MIN_SAMPLES = 4
_MAX_PUSHDOWN_KEYS = 500


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate in bytes (the file size for a stored or staged table)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, 0)


def prune_by_keys(lookup_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup table to the keys in a small batch, using a scan instead of a shuffle.

    Small key sets are pushed down to the scan, which skips most of a table sorted by that key.
    ``lookup_df`` is returned unchanged if it is already small or ``batch_df`` has too many keys.
    """
    if fits_broadcast(lookup_df):
        return lookup_df
    batch_keys = stage(batch_df.select(key).distinct(), "batch-keys")
    if not fits_broadcast(batch_keys):
        return lookup_df
    if len(key_rows := batch_keys.take(_MAX_PUSHDOWN_KEYS + 1)) <= _MAX_PUSHDOWN_KEYS:
        # Parquet pushdown checks short IN lists value by value, but long ones only by their range.
        predicates = (
            F.col(key).isin([row[0] for row in chunk])
            for chunk in batched(key_rows, 10)
        )
        return stage(
            lookup_df.filter(reduce(operator.or_, predicates, F.lit(False))),
            "batch-members",
        )
    pruned = lookup_df.join(F.broadcast(batch_keys), key, "left_semi").selectExpr(
        *lookup_df.columns
    )
    return stage(pruned, "batch-members")


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, whose join keys must be unique. Right joins are not supported.

    ``lookup_df`` is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys
    are salted in proportion to their frequency, with the lookup row replicated for each salt. Pass
    ``keys_like`` to estimate key frequencies from a DataFrame that is cheaper to read than ``df``.

    Setting ``tasks`` forces this shuffle into that many partitions even if ``lookup_df`` is small,
    which bounds the memory used by downstream operations.
    """

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, join_keys, how)

    keys = [on] if isinstance(on, str) else list(on)
    if not tasks and fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)

    salt_counts = _salts_by_key_hash(keys_like or df, keys, tasks)
    if not salt_counts:
        return shuffle_join(df, lookup_df, keys)
    key_hash = F.xxhash64(*keys)
    salt_count_map = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salt_counts.items())})"
    )
    salt_count = F.when(
        key_hash.isin(list(salt_counts)), salt_count_map[key_hash]
    ).otherwise(1)
    # Derive salts from row values so that a recomputed task partitions its rows the same way.
    hashable_columns = [
        name for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    ]
    salted = df.withColumn("_salt", F.pmod(F.hash(*hashable_columns), salt_count))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return shuffle_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def _salts_by_key_hash(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> dict[int, int]:
    """Sample ``df`` and map the hash of each hot key to its number of salts.

    At most ``1 / _HOT_KEY_THRESHOLD`` keys per partition can be hot, which bounds the result size.
    """
    num_partitions = tasks or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_hot_keys = int(num_partitions / _HOT_KEY_THRESHOLD)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = (
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    if not key_counts:
        return {}
    (_, sample_size), *top_keys = key_counts
    rows_per_salt = sample_size / max_hot_keys
    min_count = max(rows_per_salt, _HOT_KEY_MIN_SAMPLES)
    # Use twice as many salts as needed, since several salts can hash to the same partition.
    return {
        key: math.ceil(2 * count / rows_per_salt)
        for key, count in top_keys
        if count >= min_count
    }
