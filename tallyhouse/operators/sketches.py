"""Approximate aggregations using fixed-size, mergeable sketches, so only sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import quarter_label
from tallyhouse.operators.dimensions import with_region
from tallyhouse.operators.facts import YEAR_AND_MONTH


def monthly_customer_sketches(sales: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of customers per product and month.

    The default precision uses at most 8 KB per sketch, with a standard error of about 1.2%.
    """
    return (
        sales.selectExpr("prod_id", *YEAR_AND_MONTH, "cust_id")
        .groupBy("prod_id", "year", "month")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.hll_sketch_agg("cust_id", precision_bits).alias("sketch"),
        )
    )


def distinct_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into estimates per quarter ('2020-Q1'), year ('2020') and 'all'."""
    year = F.col("year").cast("string")
    periods = F.array(F.concat_ws("-", year, quarter_label()), year, F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("prod_id", "period")
        .agg(
            F.expr("sum(sale_count) AS sale_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_customers"),
        )
    )


def amount_quantiles(
    sales: DataFrame, customers: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per year and region, with rank error up to 1/``accuracy``."""
    return (
        with_region(sales, customers, "year(txn_date) AS year", "amount")
        .groupBy("year", "region")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "year", "region", "sale_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def heavy_hitter_customers(sales: DataFrame, share: float = 0.02) -> DataFrame:
    """Find all customers that account for at least ``share`` of a rep's sale count.

    False positives are possible, but none below half of ``share``. One frequent-items sketch per
    rep replaces an exact count per rep and customer. The sketch is sized to keep the count error
    below a fifth of ``share``.
    """
    top_k = int(2 / share)
    max_items_tracked = int(20 / share)
    return (
        sales.groupBy("rep_id")
        .agg(
            F.expr("count(*) AS rep_sale_count"),
            F.expr(f"approx_top_k(cust_id, {top_k}, {max_items_tracked}) AS leaders"),
        )
        .selectExpr(
            "rep_id",
            "rep_sale_count",
            "inline(leaders) AS (cust_id, approx_sale_count)",
        )
        .filter(F.col("approx_sale_count") >= 0.75 * share * F.col("rep_sale_count"))
        .select("rep_id", "cust_id", "rep_sale_count", "approx_sale_count")
    )
