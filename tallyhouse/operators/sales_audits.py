"""Data quality checks that report suspicious rows in the stored tables without modifying them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import fold_name
from tallyhouse.operators.grouping import aggregate_by_key
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import running_totals
from tallyhouse.schemas import SALES, Table
from tallyhouse.sources.scratch import stage

_MEMBER_COLUMNS = ["table_name", "member_id"]
# Each bin of the median histogram has a relative width of about 0.4%.
_BINS_PER_LOG_UNIT = 256


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Find groups of sales that differ only in ``txn_id``, with the potentially overcounted amount."""
    dedup_columns = [column for column in SALES.columns if column != "txn_id"]
    agg_input = sales.selectExpr(
        *dedup_columns,
        "txn_id AS first_txn_id",
        "txn_id AS last_txn_id",
        "1L AS copies",
    )
    return (
        aggregate_by_key(
            agg_input,
            dedup_columns,
            {"first_txn_id": "min", "last_txn_id": "max", "copies": "sum"},
        )
        .filter("copies > 1")
        .selectExpr(
            "first_txn_id",
            "last_txn_id",
            *dedup_columns,
            "copies",
            "amount * (copies - 1) AS excess_amount",
        )
    )


def find_excess_returns(sales: DataFrame) -> DataFrame:
    """Find return dates where cumulative returns exceed purchases for a customer and product."""
    group_keys = ["cust_id", "prod_id"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("txn_date")
    quantities = sales.selectExpr(
        *group_keys,
        "txn_date",
        "greatest(qty, 0) AS bought_qty",
        "greatest(-qty, 0) AS returned_qty",
    )
    return (
        aggregate_by_key(
            quantities,
            group_keys,
            {"bought_qty": "sum", "returned_qty": "sum"},
            then_by=["txn_date"],
        )
        .select(
            *group_keys,
            "txn_date",
            "returned_qty",
            F.expr("sum(returned_qty - bought_qty)")
            .over(cumulative_window)
            .alias("excess_qty"),
            F.expr("max(IF(bought_qty > 0, txn_date, NULL))")
            .over(cumulative_window)
            .alias("last_purchase"),
        )
        .filter("returned_qty > 0 AND excess_qty > 0")
    )


def lower_medians(df: DataFrame, group_keys: list[str], value_column: str) -> DataFrame:
    """Compute the exact lower ``median`` of a positive ``value_column`` for groups of any size.

    A log-scale histogram locates the narrow bin containing each median. Only the values in that
    bin are then sorted, and the sort is distributed across the cluster.
    """
    binned = df.selectExpr(
        "*", f"floor(ln({value_column}) * {_BINS_PER_LOG_UNIT}) AS band"
    )
    group_window = Window.partitionBy(*group_keys)
    median_bins = (
        binned.groupBy(*group_keys, "band")
        .count()
        .withColumn("through", F.sum("count").over(group_window.orderBy("band")))
        .withColumn("size", F.sum("count").over(group_window))
        .selectExpr(
            *group_keys,
            "band",
            "count",
            "(size + 1) DIV 2 - (through - count) AS place",
        )
        .filter("place BETWEEN 1 AND count")
        .drop("count")
    )
    candidates = lookup(
        binned, stage(median_bins, "median-bands"), [*group_keys, "band"], "inner"
    )
    return (
        running_totals(
            candidates.groupBy(*group_keys, value_column, "place").count(),
            group_keys,
            [value_column],
            "count",
        )
        .filter("place BETWEEN running_total - count + 1 AND running_total")
        .selectExpr(*group_keys, f"{value_column} AS median")
    )


def find_unit_price_outliers(sales: DataFrame, factor: float = 4) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below the product's yearly median."""
    group_keys = ["prod_id", "year"]
    unit_prices = sales.filter("qty > 0 AND amount > 0").selectExpr(
        "txn_id", "prod_id", "year(txn_date) AS year", "amount / qty AS unit_price"
    )
    medians = stage(
        lower_medians(unit_prices, group_keys, "unit_price"), "median-prices"
    )
    direction_expr = f"""CASE WHEN unit_price > median * {float(factor)}D THEN 'high'
                         WHEN unit_price < median / {float(factor)}D THEN 'low' END"""
    return (
        lookup(unit_prices, medians, group_keys, "inner")
        .selectExpr(
            *unit_prices.columns,
            "median AS median_price",
            f"{direction_expr} AS direction",
        )
        .filter("direction IS NOT NULL")
    )


def _explode_sales_by_member(
    sales: DataFrame, tables: list[Table], *columns: str
) -> DataFrame:
    """Unpivot the foreign keys to ``tables`` into one row per sale and table, in a single scan."""
    stack_args = ", ".join(f"'{table.name}', {table.columns[0]}" for table in tables)
    return sales.selectExpr(
        f"stack({len(tables)}, {stack_args}) AS (table_name, member_id)", *columns
    )


def _union_members(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the keys and names of ``tables``, taken from each dimension's first two columns."""
    member_dfs = [
        df.selectExpr(f"'{table.name}'", *table.columns[:2]).toDF(
            *_MEMBER_COLUMNS, "member_name"
        )
        for table, df in tables.items()
    ]
    return reduce(DataFrame.union, member_dfs)


def find_inactive_members(
    sales: DataFrame, tables: Mapping[Table, DataFrame], year: int
) -> DataFrame:
    """Find members with no sales in ``year``, with their nearest sale dates before and after it."""
    year = int(year)
    activity = (
        _explode_sales_by_member(
            sales, list(tables), "txn_date", "year(txn_date) AS year"
        )
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.expr(f"max(txn_date) FILTER (WHERE year < {year}) AS last_sale_before"),
            F.expr(f"min(txn_date) FILTER (WHERE year > {year}) AS first_sale_after"),
            F.expr(f"any(year = {year}) AS active"),
        )
    )
    members = _union_members(tables).join(activity, _MEMBER_COLUMNS, "left")
    return members.filter("active IS NOT TRUE").drop("active", "member_name")


def find_name_variants(
    sales: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find names that differ only in case or whitespace, with sales totals per member and group."""
    totals = (
        _explode_sales_by_member(sales, list(tables), "amount")
        .groupBy(*_MEMBER_COLUMNS)
        .agg(F.expr("sum(amount) AS total_sold"))
    )
    members = (
        _union_members(tables)
        .join(totals, _MEMBER_COLUMNS, "left")
        .fillna({"total_sold": 0})
    )
    members = stage(
        members.withColumn("folded", fold_name("member_name")), "folded-names"
    )
    variant_groups = (
        members.groupBy("table_name", "folded")
        .agg(
            F.expr("min(member_id) AS group_id"),
            F.expr("sum(total_sold) AS group_sold"),
            F.expr("count(*) AS size"),
        )
        .filter("size > 1")
    )
    return lookup(
        members, variant_groups, ["table_name", "folded"], "inner"
    ).selectExpr(
        *_MEMBER_COLUMNS, "member_name", "group_id", "total_sold", "group_sold"
    )
