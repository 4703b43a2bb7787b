"""Compute consecutive row numbers and running totals without moving a table or group to one task.

Rows are range-partitioned into evenly sized, sorted blocks, which also splits a skewed file or
year. The blocks are staged so that their boundaries cannot change if an executor is lost. A row's
number is its position within its block plus the row count of all preceding blocks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage_and_measure

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PLACE_MASK = 2**33 - 1
_ROW_NUMBER_SLICES = 16


def _sort_into_blocks(
    df: DataFrame, order_by: Sequence[str | Column]
) -> tuple[DataFrame, int, int]:
    """Sort ``df`` into blocks, adding ``_block`` and the 1-based position ``_place``.

    Return the staged DataFrame, the number of blocks and the size of the largest block.
    """
    blocks = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            f"(monotonically_increasing_id() & {_PLACE_MASK}) + 1 AS _place",
        )
    )
    blocks, metrics = stage_and_measure(
        blocks, "sorted", block="max(_block)", place="max(_place)"
    )
    return blocks, (metrics["block"] or 0) + 1, metrics["place"] or 1


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str, after: int = 0
) -> DataFrame:
    """Add row numbers from ``after + 1`` as ``output_column``. ``order_by`` must have no ties."""
    blocks, block_count, _ = _sort_into_blocks(df, order_by)
    block_sizes = (
        dict(blocks.groupBy("_block").count().collect()) if block_count > 1 else {}
    )
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(block_count - 1)), initial=after
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return blocks.selectExpr(
        "* EXCEPT (_block, _place)",
        f"array({offsets_sql})[_block] + _place AS {output_column}",
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_column: str,
) -> DataFrame:
    """Compute the running total of ``value_column`` within groups of any size.

    Adds ``rank``, ``running_total`` and ``group_total``. The grouping ``keys`` must not be null,
    and ``order_by`` must have no ties.
    """
    blocks, _, max_block_size = _sort_into_blocks(df, [*keys, *order_by])
    # The window hash-partitions by block, and many small blocks balance better than a few large ones.
    sub_block_sql = f"_block * {_ROW_NUMBER_SLICES} + (_place - 1) * {_ROW_NUMBER_SLICES} DIV {max_block_size}"
    blocks = blocks.withColumn("_block", F.expr(sub_block_sql))
    block_totals = blocks.groupBy(*keys, "_block").agg(
        F.count("*").alias("_rows"), F.sum(value_column).alias("_sum")
    )
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("_block")
    offsets = block_totals.select(
        *keys,
        "_block",
        (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_rows_before"),
        (F.sum("_sum").over(running_window) - F.col("_sum")).alias("_sum_before"),
        F.sum("_sum").over(group_window).alias("group_total"),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_place")
    return blocks.join(offsets, [*keys, "_block"]).select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(block_window)).alias("rank"),
        (F.col("_sum_before") + F.sum(value_column).over(block_window)).alias(
            "running_total"
        ),
        "group_total",
    )
