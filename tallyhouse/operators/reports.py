"""Standard reporting queries and report tables.

Each function takes facts: a stored fact table, or a DataFrame at any grain that has ``total_sold``
and the query's grouping columns. Window partitions hold at most one row per rep or product,
regardless of sales volume.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_start

_REP_COLUMNS = ("rep_id", "first_name", "last_name", "territory")


def totals_by(facts: DataFrame, *keys: str) -> DataFrame:
    """Sum ``total_sold`` by ``keys`` and count the input rows as ``fact_rows``."""
    return facts.groupBy(*keys).agg(
        F.expr("sum(total_sold) AS total_sold"), F.expr("count(*) AS fact_rows")
    )


def compare_totals(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Return the totals of two versions of a fact table side by side."""
    old = before.selectExpr(*keys, "total_sold AS sold_before", "0 AS sold_after")
    new = after.selectExpr(*keys, "0 AS sold_before", "total_sold AS sold_after")
    sum_exprs = [F.sum(name).alias(name) for name in ("sold_before", "sold_after")]
    return old.union(new).groupBy(*keys).agg(*sum_exprs)


def rank_by_total(tiebreaker: str, *partition_by: str) -> Column:
    """Rank rows from 1 by descending ``total_sold``; ties go to the lowest ``tiebreaker``."""
    return F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.desc("total_sold"), tiebreaker)
    )


def quarterly_sales(facts: DataFrame, year: int) -> DataFrame:
    """Return the total for each quarter of ``year`` that has sales."""
    return totals_by(facts.filter(F.col("year") == year), "quarter")


def quarterly_product_sales(facts: DataFrame, year: int, product: str) -> DataFrame:
    """Return one product's quarterly totals. The name match is case- and whitespace-sensitive."""
    return quarterly_sales(facts.filter(F.col("prod_name") == product), year)


def best_product(facts: DataFrame, year: int) -> DataFrame:
    return best_product_from_totals(
        totals_by(facts.filter(F.col("year") == year), "prod_name")
    )


def best_product_from_totals(totals: DataFrame) -> DataFrame:
    """Return the best-selling product, breaking ties by name in ascending order.

    Unknown products are ranked together under a null name, which sorts last in a tie.
    """
    return totals.orderBy(F.desc("total_sold"), F.asc_nulls_last("prod_name")).limit(1)


def rep_sales(facts: DataFrame, year: int) -> DataFrame:
    """Return the total for each rep with sales in ``year``. Reps sharing a name are not merged."""
    return totals_by(
        facts.filter(F.col("year") == year), "rep_id", "first_name", "last_name"
    )


def build_standard_reports(
    product_facts: DataFrame, rep_facts: DataFrame, year: int, product: str
) -> DataFrame:
    """Build the four reports that run after every warehouse refresh, as one DataFrame."""
    return union_reports(
        rep_sales(rep_facts, year),
        quarterly_sales(product_facts, year),
        quarterly_product_sales(product_facts, year, product),
        best_product(product_facts, year),
    )


def union_reports(
    rep_totals: DataFrame,
    quarterly_totals: DataFrame,
    product_totals: DataFrame,
    top_product: DataFrame,
) -> DataFrame:
    reports = {
        "rep_sales": (rep_totals, "rep_id"),
        "quarterly_sales": (quarterly_totals, "quarter"),
        "quarterly_product_sales": (product_totals, "quarter"),
        "best_product": (top_product, "prod_name"),
    }
    labelled = [
        df.selectExpr(
            f"'{name}' AS answer", f"string({key}) AS item", f"* EXCEPT ({key})"
        )
        for name, (df, key) in reports.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )


def top_reps_global_limit(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the first ``k`` yearly rep totals, ordered by year and then descending total.

    The limit is global, so the rows usually all come from the earliest year.
    """
    totals = totals_by(facts, "year", *_REP_COLUMNS).drop("fact_rows")
    return totals.orderBy("year", F.desc("total_sold"), "rep_id").limit(k)


def top_reps_per_year(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` reps per year, with a ``rank`` that is unique within the year."""
    return (
        totals_by(facts, "year", *_REP_COLUMNS)
        .withColumn("rank", rank_by_total("rep_id", "year"))
        .filter(F.col("rank") <= k)
        .selectExpr("year", "rank", *_REP_COLUMNS, "total_sold")
    )


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Return chronological monthly totals for the line chart. Months without sales are omitted."""
    return (
        totals_by(facts, "year", "month")
        .withColumn("month_start", month_start())
        .withColumn("label", month_label("month_start"))
        .selectExpr("year", "month", "month_start", "label", "total_sold")
        .orderBy("year", "month")
    )


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Return each year's peak month, lowest month and average monthly total.

    Ties go to the earliest month. The average covers only months with sales.
    """
    return (
        totals_by(facts, "year", "month")
        .groupBy("year")
        .agg(
            F.expr("max_by(month, struct(total_sold, -month)) AS peak_month"),
            F.expr("max(total_sold) AS peak_sold"),
            F.expr("min_by(month, struct(total_sold, month)) AS low_month"),
            F.expr("min(total_sold) AS low_sold"),
            F.expr("sum(total_sold) / count(*) AS avg_sold"),
        )
    )


def territory_leaders(facts: DataFrame) -> DataFrame:
    """Return each territory's yearly sales share, top rep and count of reps in the year's top five."""
    return (
        totals_by(facts, "year", "rep_id", "territory")
        .withColumn("rank", rank_by_total("rep_id", "year"))
        .withColumn("year_sold", F.sum("total_sold").over(Window.partitionBy("year")))
        .withColumnRenamed("total_sold", "rep_sold")
        .groupBy("year", "territory")
        .agg(
            F.expr("count(*) AS rep_count"),
            F.expr("sum(rep_sold) AS total_sold"),
            F.expr("try_divide(sum(rep_sold), max(year_sold)) AS share"),
            F.expr("min_by(rep_id, rank) AS leader_id"),
            F.expr("max(rep_sold) AS leader_sold"),
            F.expr("CAST(count_if(rank <= 5) AS INT) AS top_five_count"),
        )
    )


def top_products_per_region(facts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products per region and quarter, with their ``share`` of its sales."""
    market_keys = ("year", "quarter", "region")
    market_total = F.sum("total_sold").over(Window.partitionBy(*market_keys))
    return (
        totals_by(facts, *market_keys, "prod_id")
        .select(
            *market_keys,
            rank_by_total("prod_id", *market_keys).alias("rank"),
            "prod_id",
            "total_sold",
            F.try_divide("total_sold", market_total).alias("share"),
        )
        .filter(F.col("rank") <= k)
    )
