"""Aggregate with bounded task sizes when there are nearly as many groups as rows.

A plain ``groupBy`` holds every group of a file split in memory, and then every group of a shuffle
partition. This module repartitions first, with a partition count based on the number of rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.tallyhouse.rowsPerTask"
_ROWS_PER_TASK = 500_000
# Sampling only affects partitioning; every row is still aggregated.
_SAMPLE_FRACTION = 0.02
# A key is pre-aggregated before the shuffle if it alone would fill this fraction of a task.
_HOT_KEY_THRESHOLD = 0.25


def _rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))


def task_count(spark: SparkSession, row_count: float) -> int:
    """Return the number of tasks for ``row_count`` rows: one, or a multiple of the core count."""
    required_tasks = row_count / _rows_per_task(spark)
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(required_tasks / cores) * cores if required_tasks > 1 else 1


def aggregate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Group by ``keys`` and ``then_by``; ``aggregations`` maps columns to 'sum', 'min' or 'max'.

    The result is partitioned by ``keys``, so a join or window on these columns needs no further
    shuffle. To limit skew, hot keys are pre-aggregated to one row per ``then_by`` value.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{function}({name}) AS {name}")
            for name, function in aggregations.items()
        )
        return input_df.groupBy(*keys, *then_by).agg(*agg_exprs)

    df = df.select(*keys, *then_by, *aggregations)
    row_count, hot_key_hashes = _estimate_size_and_skew(df, keys)
    if hot_key_hashes:
        is_hot_key = F.xxhash64(*keys).isin(hot_key_hashes)
        df = df.filter(~is_hot_key).unionByName(aggregate(df.filter(is_hot_key)))
    return aggregate(df.repartition(task_count(df.sparkSession, row_count), *keys))


def _estimate_size_and_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, list[int]]:
    """Sample ``df`` and return its estimated row count and the hashes of its hot keys.

    At most ``1 / _HOT_KEY_THRESHOLD`` keys per task can be hot, which bounds the result size.
    """
    min_count = max(
        _rows_per_task(df.sparkSession) * _HOT_KEY_THRESHOLD * _SAMPLE_FRACTION, 2
    )
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    key_counts = dict(
        sample.rollup("key")
        .count()
        .filter(f"key IS NULL OR count >= {min_count}")
        .collect()
    )
    return key_counts.pop(None, 0) / _SAMPLE_FRACTION, sorted(key_counts)
