"""Build the monthly product and rep fact tables.

Sales are aggregated by key before the dimension joins, so even a customer with a third of all
sales contributes at most one row per product and month to them. The joins are outer joins: sales
with an unknown product, customer or rep are kept, with null attributes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import quarter_label
from tallyhouse.operators.constraints import flag_unknown_keys
from tallyhouse.operators.dimensions import customer_regions, product_names
from tallyhouse.operators.grouping import aggregate_by_key
from tallyhouse.operators.lookup import fits_broadcast, lookup
from tallyhouse.schemas import PRODUCT_FACTS, REP_FACTS

REP_FACT_KEY = ["rep_id", "year", "month", "prod_name"]
YEAR_AND_MONTH = ("year(txn_date) AS year", "month(txn_date) AS month")

# Limits of the INT and VARCHAR(255) column types in a relational warehouse.
_INT_RANGE = (-(2**31), 2**31 - 1)
_TEXT_LENGTH = 255


def monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute ``total_sold`` by calendar month and ``keys``. Months without sales are omitted."""
    return (
        sales.selectExpr(*keys, *YEAR_AND_MONTH, "amount")
        .groupBy(*keys, "year", "month")
        .agg(F.expr("coalesce(sum(amount), 0) AS total_sold"))
        .withColumn("quarter", quarter_label())
    )


def product_facts(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the product facts, with one row per product, customer and month.

    The stored table omits ``cust_id``, so its rows can look identical but must not be deduplicated.
    """
    regions = customer_regions(customers)
    if fits_broadcast(regions):
        totals = monthly_totals(sales, "prod_id", "cust_id")
    else:
        totals = _totals_by_customer(sales).withColumn(
            "total_sold", F.zeroifnull("total_sold")
        )
    totals_with_region = totals.join(regions, "cust_id", "left")
    return lookup(
        totals_with_region, product_names(products), "prod_id", keys_like=sales
    )


def _totals_by_customer(sales: DataFrame, *counts: str) -> DataFrame:
    """Sum ``total_sold`` and ``counts`` per customer, product and month.

    Partitioning by ``cust_id`` lets the aggregation and the later customer join share one shuffle.
    """
    projected = sales.selectExpr(
        "cust_id", "prod_id", *YEAR_AND_MONTH, "amount AS total_sold", *counts
    )
    aggregations = dict.fromkeys(["total_sold", *counts], "sum")
    totals = aggregate_by_key(
        projected, ["cust_id"], aggregations, then_by=["prod_id", "year", "month"]
    )
    return totals.withColumn("quarter", quarter_label())


def merged_product_facts(
    sales: DataFrame, merges: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the product facts after reassigning sales to their ``surviving_id`` in ``merges``.

    ``moved_count`` is the number of reassigned sales in each row.
    """
    grain = ["prod_id", "cust_id", "year", "month"]
    # txn_id is read only for salted joins, where it spreads otherwise identical sales across salts.
    projected = sales.select("txn_id", "prod_id", "cust_id", "txn_date", "amount")
    reassigned = lookup(
        projected, merges.select("cust_id", "surviving_id"), "cust_id"
    ).selectExpr(
        "* EXCEPT (cust_id)",
        "coalesce(surviving_id, cust_id) AS cust_id",
        "nvl2(surviving_id, 1L, 0L) AS moved_count",
    )
    totals = _totals_by_customer(reassigned, "moved_count")
    totals_with_region = totals.join(customer_regions(customers), "cust_id", "left")
    enriched = lookup(
        totals_with_region, product_names(products), "prod_id", keys_like=sales
    )
    return enriched.select(
        *grain, "quarter", "prod_name", "region", "total_sold", "moved_count"
    )


def rep_facts(sales: DataFrame, products: DataFrame, reps: DataFrame) -> DataFrame:
    """Build one fact row per rep, product and month. The stored table omits ``prod_id``."""
    return (
        monthly_totals(sales, "rep_id", "prod_id")
        .join(product_names(products), "prod_id", "left")
        .join(reps, "rep_id", "left")
    )


def rep_fact_changes(stored_facts: DataFrame, records: DataFrame) -> DataFrame:
    """Return the key, new total and ``outcome`` of each rep fact affected by typed ``records``."""
    increments = records.selectExpr(
        "rep_id",
        *YEAR_AND_MONTH,
        "prod AS prod_name",
        "amount AS total_sold",
        "true AS is_new",
    )
    return (
        stored_facts.selectExpr(*REP_FACT_KEY, "total_sold", "false AS is_new")
        .unionByName(increments)
        .groupBy(*REP_FACT_KEY)
        .agg(
            F.expr("sum(total_sold) AS total_sold"),
            F.expr(
                "IF(every(is_new), 'inserted', IF(any(is_new), 'updated', NULL)) AS outcome"
            ),
        )
        .filter("outcome IS NOT NULL")
    )


def enrich_rep_totals(totals: DataFrame, reps: DataFrame) -> DataFrame:
    """Build full rep fact rows from keys and totals, using the current attributes in ``reps``."""
    base_facts = totals.selectExpr(*REP_FACT_KEY, "total_sold").withColumn(
        "quarter", quarter_label()
    )
    return base_facts.join(reps, "rep_id", "left")


def outdated_rep_years(stored_facts: DataFrame, reps: DataFrame) -> DataFrame:
    """Return each ``year`` with a fact whose rep attributes no longer match ``reps``."""
    attributes_sql = "struct(first_name, last_name, territory)"
    stored_attributes = stored_facts.selectExpr(
        "year", "rep_id", f"{attributes_sql} AS label"
    ).distinct()
    outdated = stored_attributes.join(reps, "rep_id", "left").filter(
        f"label <> {attributes_sql}"
    )
    return outdated.select("year").distinct()


def union_facts(product_facts_df: DataFrame, rep_facts_df: DataFrame) -> DataFrame:
    """Union both fact tables, tagged by ``fact_table``. Missing columns are filled with null."""
    left = product_facts_df.selectExpr(
        "'product_facts' AS fact_table", *PRODUCT_FACTS.columns
    )
    right = rep_facts_df.selectExpr("'rep_facts' AS fact_table", *REP_FACTS.columns)
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.selectExpr("fact_table", "prod_id", "region", *REP_FACTS.columns)


def preview(
    product_facts_df: DataFrame, rep_facts_df: DataFrame, rows_per_table: int = 10
) -> DataFrame:
    """Return up to ``rows_per_table`` arbitrary rows from each fact table."""
    return union_facts(
        product_facts_df.limit(rows_per_table), rep_facts_df.limit(rows_per_table)
    )


def find_warehouse_limit_violations(
    product_facts_df: DataFrame, rep_facts_df: DataFrame
) -> DataFrame:
    """Return the product and rep fact rows that exceed the INT or VARCHAR(255) limits."""

    def flag_violations(
        df: DataFrame, table_name: str, party_column: str, *text_columns: str
    ) -> DataFrame:
        too_long_sql = " OR ".join(
            f"length({column}) > {_TEXT_LENGTH}" for column in text_columns
        )
        return df.selectExpr(
            f"'{table_name}' AS fact_table",
            "prod_id",
            f"{party_column} AS party_id",
            "year",
            "month",
            "total_sold",
            f"total_sold NOT BETWEEN {_INT_RANGE[0]} AND {_INT_RANGE[1]} AS too_large",
            f"coalesce({too_long_sql}, false) AS too_long",
        )

    rep_text_columns = ("prod_name", "first_name", "last_name", "territory")
    return (
        flag_violations(
            product_facts_df, "product_facts", "cust_id", "prod_name", "region"
        )
        .union(flag_violations(rep_facts_df, "rep_facts", "rep_id", *rep_text_columns))
        .filter("too_large OR too_long")
    )


def summarize_removal(
    removed_sales: DataFrame,
    remaining_sales: DataFrame,
    products: DataFrame,
    product_facts_df: DataFrame,
    rep_facts_df: DataFrame,
) -> DataFrame:
    """Summarize removed sales, remaining sales and both fact tables by product name and month."""

    def aggregate_monthly(df: DataFrame, *measures: str) -> DataFrame:
        totals = df.groupBy("prod_id", *map(F.expr, YEAR_AND_MONTH)).agg(
            *map(F.expr, measures)
        )
        return totals.join(product_names(products), "prod_id", "left")

    def build_sum_exprs(*columns: str) -> list:
        return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]

    grain = ["prod_name", "year", "month"]
    combined = aggregate_monthly(
        removed_sales, "count(*) AS removed_count", "sum(amount) AS removed_sold"
    )
    for measures_df in (
        aggregate_monthly(
            remaining_sales, "count(*) AS sale_count", "max(txn_id) AS last_txn_id"
        ),
        product_facts_df.selectExpr(
            *grain, "1 AS product_fact_rows", "total_sold AS product_fact_total"
        ),
        rep_facts_df.selectExpr(
            *grain, "1 AS rep_fact_rows", "total_sold AS rep_fact_total"
        ),
    ):
        combined = combined.unionByName(measures_df, allowMissingColumns=True)
    return combined.groupBy(*grain).agg(
        *build_sum_exprs("removed_count", "removed_sold", "sale_count"),
        F.expr("max(last_txn_id) AS last_txn_id"),
        *build_sum_exprs(
            "product_fact_rows", "product_fact_total", "rep_fact_rows", "rep_fact_total"
        ),
    )


def reconciliation(
    sales: DataFrame,
    parents: dict[str, DataFrame],
    product_facts_df: DataFrame,
    rep_facts_df: DataFrame,
) -> DataFrame:
    """Compare monthly sales counts and totals with those of both stored fact tables.

    ``parents`` maps ``prod_id``, ``cust_id`` and ``rep_id`` to their dimension tables. A month
    missing from one source shows zeros for that source.
    """
    flagged = flag_unknown_keys(
        sales.selectExpr("txn_id", "txn_date", "amount", *parents), parents
    )
    combined = flagged.selectExpr(
        *YEAR_AND_MONTH,
        "1 AS sale_count",
        "amount AS sales_total",
        "IF(unknown_prod_id, amount, 0) AS no_product_total",
        "IF(unknown_cust_id, amount, 0) AS no_region_total",
        "IF(unknown_rep_id, amount, 0) AS no_rep_total",
    )
    measures = ["sale_count", "sales_total"]
    for name, facts in (("product_fact", product_facts_df), ("rep_fact", rep_facts_df)):
        measures_df = facts.selectExpr(
            "year", "month", f"1 AS {name}_rows", f"total_sold AS {name}_total"
        )
        combined = combined.unionByName(measures_df, allowMissingColumns=True)
        measures += [f"{name}_rows", f"{name}_total"]
    measures += ["no_product_total", "no_region_total", "no_rep_total"]
    sum_exprs = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    return combined.groupBy("year", "month").agg(*sum_exprs)
