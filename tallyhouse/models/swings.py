"""Explain each year's peak and lowest month.

Monthly totals are decomposed into trend, seasonality and a one-off residual. The same is then done
for every product, region, rep and customer to identify the largest one-off effects. Medians are
used throughout so that an outlier sale, or its reversal, is not mistaken for trend or seasonality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import with_region
from tallyhouse.operators.facts import YEAR_AND_MONTH
from tallyhouse.operators.grouping import task_count
from tallyhouse.operators.lookup import prune_by_keys
from tallyhouse.sources.scratch import stage

_MEMBER_COLUMNS = ("dimension", "member_id", "region")
# A monthly row with its member's history attached uses the memory of about this many plain rows.
_HISTORY_WEIGHT = 4


def _shrunk_median(lifts: str) -> str:
    """Build SQL for the median of sorted yearly values, shrunk toward 0 for under three years."""
    return f"""
        CASE WHEN size({lifts}) < 2 THEN 0
             WHEN size({lifts}) = 2 THEN sort_array(array_append({lifts}, 0D))[1]
             ELSE ({lifts}[(size({lifts}) - 1) DIV 2] + {lifts}[size({lifts}) DIV 2]) / 2 END
    """


def decompose_months(monthly_totals: DataFrame) -> DataFrame:
    """Decompose monthly totals into ``trend_sold``, ``season_effect`` and ``one_off_effect``.

    A year's trend is a line through its median month, with the median year-over-year change as its
    slope. Seasonality is a calendar month's typical relative deviation from that trend.
    """
    year_window = Window.partitionBy("year")
    month_window = Window.partitionBy("month")
    yoy_window = month_window.orderBy("year")
    prev_change, next_change = (
        (shift("total_sold").over(yoy_window) - F.col("total_sold"))
        / (shift("year").over(yoy_window) - F.col("year"))
        for shift in (F.lag, F.lead)
    )
    slope = F.coalesce(F.median("yearly_change").over(year_window), F.lit(0)) / 12
    trend_offset = slope * (F.col("month") - F.avg("month").over(year_window))
    lift = F.expr("IF(trend_sold > 0, total_sold / trend_sold - 1, NULL)")
    season_effect = f"trend_sold * {_shrunk_median('lifts')} AS season_effect"
    return (
        monthly_totals.withColumn(
            "yearly_change",
            F.coalesce((prev_change + next_change) / 2, prev_change, next_change),
        )
        .withColumn("rise", trend_offset)
        .withColumn(
            "trend_sold",
            F.expr("median(total_sold - rise)").over(year_window) + F.col("rise"),
        )
        .withColumn("lifts", F.sort_array(F.collect_list(lift).over(month_window)))
        .selectExpr("year", "month", "total_sold", "trend_sold", season_effect)
        .selectExpr("*", "total_sold - trend_sold - season_effect AS one_off_effect")
    )


def explain_monthly_swings(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    reps: DataFrame,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` one-off effects per dimension for each year's 'peak' and 'low' month.

    A dimension member's sales in the month are the sum of three components. ``member_expected`` is
    its baseline share, taken from the year's other months, of trend plus seasonality.
    ``member_season`` is its recurring deviation from that share in this calendar month, and
    ``member_one_off`` is the residual.
    """
    member_months = stage(_aggregate_member_months(sales, customers), "member-months")
    by_month = member_months.filter("dimension = 'region'").groupBy("year", "month")
    yearly_extremes = _find_peak_and_low_months(
        decompose_months(by_month.agg(F.expr("sum(sold) AS total_sold")))
    )

    rank_window = Window.partitionBy("year", "extreme", "dimension").orderBy(
        F.abs("member_one_off").desc(), "member_id", "region"
    )
    top_effects = (
        _compute_member_effects(member_months, yearly_extremes)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )
    top_effects = stage(top_effects, "largest-effects")
    customers = prune_by_keys(
        customers, top_effects.selectExpr("member_id AS cust_id"), "cust_id"
    )
    name_dfs = [
        products.selectExpr(
            "'product' AS dimension", "prod_id AS member_id", "prod AS name"
        ),
        customers.selectExpr("'customer'", "cust_id", "cust"),
        reps.selectExpr("'rep'", "rep_id", "concat(first_name, ' ', last_name)"),
    ]
    enriched = top_effects.join(
        reduce(DataFrame.union, name_dfs), ["dimension", "member_id"], "left"
    )
    return enriched.selectExpr(
        "year",
        "extreme",
        "swing.*",
        "dimension",
        "rank",
        "member_id",
        "coalesce(name, region) AS member_name",
        "member_sold",
        "member_expected",
        "member_season",
        "member_one_off",
    )


def _aggregate_member_months(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate monthly sales for every product, customer, rep and region.

    Each task holds one sum per customer and month, so the number of sales per task is bounded.
    """
    columns = (*YEAR_AND_MONTH, "prod_id", "rep_id", "amount")
    num_tasks = task_count(sales.sparkSession, sales.count())
    sales_with_region = with_region(sales, customers, *columns, tasks=num_tasks)
    unpivot_expr = """
        stack(4, 'product', prod_id, NULL, 'customer', cust_id, NULL,
                 'rep', rep_id, NULL, 'region', NULL, region) AS (dimension, member_id, region)
    """
    return (
        sales_with_region.selectExpr("year", "month", "amount", unpivot_expr)
        .groupBy(*_MEMBER_COLUMNS, "year", "month")
        .agg(F.expr("sum(amount) AS sold"))
    )


def _sum_by_month(column: str) -> Column:
    """Aggregate ``column`` into an array of twelve sums, January to December."""
    sums = ", ".join(f"sum(IF(month = {month}, {column}, 0))" for month in range(1, 13))
    return F.expr(f"array({sums})")


def _find_peak_and_low_months(decomposed: DataFrame) -> DataFrame:
    month_struct = (
        "struct(month, total_sold, trend_sold, season_effect, one_off_effect)"
    )
    return decomposed.groupBy("year").agg(
        F.expr(f"max_by({month_struct}, struct(total_sold, -month)) AS peak"),
        F.expr(f"min_by({month_struct}, struct(total_sold, month)) AS low"),
        _sum_by_month("total_sold").alias("all_sold"),
        F.expr("sum(total_sold) AS all_in_year"),
    )


def _compute_member_effects(
    member_months: DataFrame, yearly_extremes: DataFrame
) -> DataFrame:
    def subtract_extremes(total: str, by_month: str) -> str:
        low_month_sales = f"IF(low.month = peak.month, 0, {by_month}[low.month - 1])"
        return f"{total} - {by_month}[peak.month - 1] - {low_month_sales}"

    baseline_share = f"""coalesce(
        try_divide({subtract_extremes("in_year", "sold")},
                   {subtract_extremes("all_in_year", "all_sold")}),
        try_divide(in_year, all_in_year), 0)"""
    member_window = Window.partitionBy(*_MEMBER_COLUMNS)
    history = F.collect_list(F.struct("share", "sold", "all_sold")).over(member_window)
    baseline = "y.share * y.all_sold[swing.month - 1]"
    lift = f"IF(y.share > 0 AND {baseline} > 0, y.sold[swing.month - 1] / ({baseline}) - 1, NULL)"
    same_month_lifts = f"sort_array(array_compact(transform(history, y -> {lift})))"
    num_tasks = task_count(
        member_months.sparkSession, _HISTORY_WEIGHT * member_months.count()
    )
    return (
        member_months.repartition(num_tasks, *_MEMBER_COLUMNS)
        .groupBy(*_MEMBER_COLUMNS, "year")
        .agg(_sum_by_month("sold").alias("sold"), F.sum("sold").alias("in_year"))
        # One row per calendar year, so always small enough to broadcast.
        .join(F.broadcast(yearly_extremes), "year")
        .selectExpr("*", f"{baseline_share} AS share")
        .withColumn("history", history)
        .selectExpr("*", "stack(2, 'peak', peak, 'low', low) AS (extreme, swing)")
        .selectExpr(
            "*",
            "sold[swing.month - 1] AS member_sold",
            "share * (swing.trend_sold + swing.season_effect) AS member_expected",
            f"{same_month_lifts} AS same_month",
        )
        .selectExpr(
            "*", f"member_expected * {_shrunk_median('same_month')} AS member_season"
        )
        .selectExpr(
            "*", "member_sold - member_expected - member_season AS member_one_off"
        )
    )
