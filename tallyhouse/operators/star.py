"""Build a star schema and a cube of sales by month, product, rep and region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import quarter_label
from tallyhouse.operators.dimensions import customer_regions, product_names, with_region
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import number_rows

UNKNOWN_REGION_ID = 0
CUBE_ATTRIBUTES = ("year", "prod_name", "region", "territory")


def build_region_dimension(customers: DataFrame) -> DataFrame:
    """Assign surrogate keys from 1 to customer countries; add a null region for unknown customers."""
    regions = customer_regions(customers).select("region").distinct()
    unknown_region = customers.sparkSession.sql(
        f"SELECT NULL AS region, {UNKNOWN_REGION_ID} AS region_id"
    )
    return number_rows(regions, ["region"], "region_id").unionByName(unknown_region)


def build_sales_facts(
    sales: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Build the monthly fact table, with only keys and measures. ``month_id`` is in yyyymm format."""
    month_id_expr = "year(txn_date) * 100 + month(txn_date) AS month_id"
    return (
        with_region(
            sales, customers, month_id_expr, "prod_id", "rep_id", "qty", "amount"
        )
        .groupBy("month_id", "prod_id", "rep_id", "region")
        .agg(
            F.expr("count(*) AS sale_count"),
            F.expr("sum(qty) AS total_qty"),
            F.expr("sum(amount) AS total_sold"),
        )
        .join(regions, "region", "left")
        .fillna({"region_id": UNKNOWN_REGION_ID})
        .drop("region")
    )


def build_month_dimension(facts: DataFrame) -> DataFrame:
    return (
        facts.select("month_id")
        .distinct()
        .selectExpr("month_id", "month_id DIV 100 AS year", "month_id % 100 AS month")
        .withColumn("quarter", quarter_label())
    )


def add_inferred_members(
    members: DataFrame, facts: DataFrame, join_key: str
) -> DataFrame:
    """Add a row with null attributes for each key in ``facts`` that is missing from ``members``."""
    return members.join(facts.select(join_key).distinct(), join_key, "full")


def build_sales_cube(
    sales: DataFrame, products: DataFrame, customers: DataFrame, reps: DataFrame
) -> DataFrame:
    """Compute counts and totals for all 16 grouping sets of the cube's attributes.

    ``grain`` has a '1' for each attribute in the grouping set, which distinguishes a rolled-up null
    from an unknown member. Sales are pre-aggregated to the finest grain before the 16x expansion.
    """
    enriched = with_region(
        sales, customers, "year(txn_date) AS year", "prod_id", "rep_id", "amount"
    )
    enriched = lookup(
        enriched, reps.select("rep_id", "territory"), "rep_id", keys_like=sales
    )
    pre_aggregated = (
        enriched.groupBy("year", "prod_id", "region", "territory")
        .agg(F.expr("count(*) AS sale_count"), F.expr("sum(amount) AS total_sold"))
        .join(product_names(products), "prod_id", "left")
    )
    measures = [
        F.sum("sale_count").alias("sale_count"),
        F.sum("total_sold").alias("total_sold"),
    ]
    grain_flags = ", ".join(
        f"CAST(1 - grouping({name}) AS STRING)" for name in CUBE_ATTRIBUTES
    )
    return pre_aggregated.cube(*CUBE_ATTRIBUTES).agg(
        F.expr(f"concat({grain_flags}) AS grain"), *measures
    )
