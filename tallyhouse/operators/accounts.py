"""Customer analytics. Sales are aggregated per customer and year, month or day before windowing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.operators.dimensions import customer_regions
from tallyhouse.operators.numbering import running_totals
from tallyhouse.sources.scratch import stage_and_measure


def customer_concentration(sales: DataFrame) -> DataFrame:
    """Rank customers by sales within each year, with the running total and cumulative share."""
    totals = sales.groupBy(F.year("txn_date").alias("year"), "cust_id").agg(
        F.expr("sum(amount) AS total_sold")
    )
    ranked = running_totals(
        totals, ["year"], [F.desc("total_sold"), "cust_id"], "total_sold"
    )
    return ranked.selectExpr(
        *totals.columns,
        "rank",
        "running_total AS running_sold",
        "try_divide(running_total, group_total) AS running_share",
    )


def customer_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and sales for customer cohorts defined by month of first sale."""
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        sales.groupBy("cust_id", F.trunc("txn_date", "month").alias("sale_month"))
        .agg(F.expr("sum(amount) AS amount"))
        .withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("cust_id"))
        )
        .withColumn(
            "months_since", month_index("sale_month") - month_index("cohort_month")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.expr("count(*) AS active_customers"), F.expr("sum(amount) AS total_sold")
        )
        .withColumn("cohort_size", cohort_size)
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "total_sold",
            "active_customers / cohort_size AS retention",
        )
    )


def rolling_active_customers(
    sales: DataFrame, customers: DataFrame, days: int = 90
) -> DataFrame:
    """Compute exact distinct customers and sales over the last ``days`` days, per region and day.

    Each customer-day emits two deltas, on entering and leaving the rolling window, instead of
    ``days`` copies. The count changes only when the customer's window was, or becomes, empty.
    """
    days = int(days)
    customer_window = Window.partitionBy("cust_id").orderBy("day")
    deltas = (
        sales.groupBy("cust_id", F.unix_date("txn_date").alias("day"))
        .agg(F.expr("sum(amount) AS amount"))
        .withColumns(
            {
                "before": F.lag("day").over(customer_window),
                "after": F.lead("day").over(customer_window),
            }
        )
        .join(customer_regions(customers), "cust_id", "left")
        .selectExpr(
            "region",
            f"""stack(2, day, IF(day - before < {days}, 0, 1), amount,
                         day + {days}, IF(after - day < {days}, 0, -1), -amount
                ) AS (day, customers, sold)""",
        )
        .groupBy("region", "day")
        .agg(F.expr("sum(customers) AS customers"), F.expr("sum(sold) AS sold"))
    )
    deltas, metrics = stage_and_measure(
        deltas, "daily-changes", last_day=f"max(day) - {days}"
    )
    last_day = metrics["last_day"] or 0
    region_window = Window.partitionBy("region").orderBy("day")
    return (
        deltas.filter(f"day <= {last_day}")
        .select(
            "region",
            "day",
            (F.lead("day", default=last_day + 1).over(region_window) - 1).alias(
                "holds_until"
            ),
            F.sum("customers").over(region_window).alias("active_customers"),
            F.sum("sold").over(region_window).alias("total_sold"),
        )
        .filter("active_customers > 0")
        .selectExpr("*", "explode(sequence(day, holds_until)) AS each_day")
        .selectExpr(
            "region",
            "date_from_unix_date(each_day) AS as_of",
            "active_customers",
            "total_sold",
        )
    )
