"""Monthly time series for products and reps. Window functions run on aggregates, never raw sales."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.facts import monthly_totals
from tallyhouse.sources.scratch import stage_and_measure


def _aggregate_product_months(sales: DataFrame) -> tuple[DataFrame, range]:
    """Return totals per product and month index, and the month range, in one scan of the sales."""
    totals = sales.groupBy("prod_id", month_index("txn_date").alias("month_index")).agg(
        F.expr("sum(amount) AS total_sold")
    )
    totals, bounds = stage_and_measure(
        totals, "product-months", start="min(month_index)", stop="max(month_index) + 1"
    )
    return totals, range(bounds["start"] or 0, bounds["stop"] or 0)


def compute_product_monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth per product, zero-filling missing months."""
    totals, month_range = _aggregate_product_months(sales)
    month_spine = (
        totals.select("prod_id")
        .distinct()
        .selectExpr(
            "prod_id",
            f"explode(sequence({month_range.start}, {month_range.stop - 1})) AS month_index",
        )
    )
    product_window = Window.partitionBy("prod_id").orderBy("month_index")
    growth_template = "IF({0} > 0, (total_sold - {0}) / {0}, NULL)"
    return (
        month_spine.join(totals, ["prod_id", "month_index"], "left")
        .fillna({"total_sold": 0})
        .select(
            "prod_id",
            F.expr(
                "make_date(month_index DIV 12, month_index % 12 + 1, 1) AS month_start"
            ),
            "total_sold",
            F.lag("total_sold", 1).over(product_window).alias("prev_month_sold"),
            F.lag("total_sold", 12).over(product_window).alias("prev_year_sold"),
        )
        .selectExpr(
            "*",
            f"{growth_template.format('prev_month_sold')} AS month_growth",
            f"{growth_template.format('prev_year_sold')} AS year_growth",
        )
    )


def compute_seasonal_index(sales: DataFrame) -> DataFrame:
    """Compute each calendar month's average sales relative to the product's monthly mean.

    Months without sales count as 0.
    """
    totals, month_range = _aggregate_product_months(sales)
    year_counts = Counter(index % 12 + 1 for index in month_range)
    month_structs = ", ".join(
        f"""struct({month} AS month, {year_counts[month]} AS year_count,
                   sum(IF(month_index % 12 + 1 = {month}, total_sold, 0)) AS month_sold)"""
        for month in range(1, 13)
    )
    return (
        totals.groupBy("prod_id")
        .agg(
            F.expr(f"array({month_structs}) AS months"),
            F.expr(f"try_divide(sum(total_sold), {len(month_range)}) AS mean_sold"),
        )
        .selectExpr("prod_id", "mean_sold", "inline(months)")
        .filter("year_count > 0")
        .selectExpr(
            "prod_id",
            "month",
            "year_count",
            "month_sold / year_count AS avg_sold",
            "IF(mean_sold > 0, month_sold / year_count / mean_sold, NULL) AS season_index",
        )
    )


def compute_price_volume_effects(sales: DataFrame) -> DataFrame:
    """Decompose each product's year-over-year sales change into volume and price effects.

    The volume effect is the quantity change at the prior year's average price; the remainder is
    the price effect. Both are null unless the net quantity is positive in both years.
    """
    prev_year_window = (
        Window.partitionBy("prod_id").orderBy("year").rangeBetween(-1, -1)
    )
    volume_expr = "IF(qty > 0 AND prev_qty > 0, prev_year_sold / prev_qty * (qty - prev_qty), NULL)"
    return (
        sales.groupBy("prod_id", F.year("txn_date").alias("year"))
        .agg(F.expr("sum(qty) AS qty"), F.expr("sum(amount) AS total_sold"))
        .withColumn("prev_qty", F.sum("qty").over(prev_year_window))
        .withColumn("prev_year_sold", F.sum("total_sold").over(prev_year_window))
        .selectExpr(
            "prod_id",
            "year",
            "total_sold",
            "prev_year_sold",
            f"{volume_expr} AS volume_effect",
        )
        .selectExpr("*", "total_sold - prev_year_sold - volume_effect AS price_effect")
    )


def compute_rep_year_to_date(sales: DataFrame) -> DataFrame:
    """Compute each rep's year-to-date total and rank by month.

    Rows run from the rep's first sale of the year through that year's last month with any sales.
    """
    year_window = Window.partitionBy("year")
    rep_year_window = Window.partitionBy("year", "rep_id").orderBy("month")
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.desc("ytd_sold"), "rep_id"
    )
    fill_end_month = F.coalesce(
        F.lead("month").over(rep_year_window) - 1, F.col("last_month")
    )
    return (
        monthly_totals(sales, "rep_id")
        .withColumn("last_month", F.max("month").over(year_window))
        .withColumns(
            {
                "ytd_sold": F.sum("total_sold").over(rep_year_window),
                "idle_until": fill_end_month,
            }
        )
        .withColumnRenamed("month", "sale_month")
        .selectExpr("*", "explode(sequence(sale_month, idle_until)) AS month")
        .withColumn("rank", F.row_number().over(rank_window))
        .select(
            "year",
            "month",
            "rep_id",
            F.expr("IF(month = sale_month, total_sold, 0) AS total_sold"),
            "ytd_sold",
            "rank",
            (F.lag("rank").over(rep_year_window) - F.col("rank")).alias(
                "places_gained"
            ),
        )
    )
