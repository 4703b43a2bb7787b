"""Analytical queries on trends, customers and distributions."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import accounts, sketches, trends
from tallyhouse.queries.shared_sql import DETAILED_SALES
from tallyhouse.queries.workspace import open_store
from tallyhouse.schemas import CUSTOMER_SKETCHES, CUSTOMERS, SALES
from tallyhouse.sources.tables import TableFolder, read_tables

# The ``series`` CTE holds each product's total for every month from the first sale to the last.
_PRODUCT_SERIES = """
span AS (
    SELECT unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM salestxn
),
totals AS (
    SELECT prod_id, date_trunc('month', txn_date)::DATE AS month_start, sum(amount) AS sold
    FROM salestxn GROUP BY ALL
),
series AS (
    SELECT prod_id, month_start, coalesce(sold, 0)::BIGINT AS total_sold
    FROM (SELECT DISTINCT prod_id, unnest((SELECT list(month_start) FROM span)) AS month_start
          FROM totals)
    LEFT JOIN totals USING (prod_id, month_start)
)"""


def product_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly product sales with month-over-month and year-over-year growth."""
    return trends.compute_product_monthly_growth(
        TableFolder(spark, data_dir).read(SALES)
    )


PRODUCT_MONTHLY_GROWTH_SQL = f"""
WITH {_PRODUCT_SERIES}
SELECT *, lag(total_sold, 1) OVER months AS prev_month_sold,
    lag(total_sold, 12) OVER months AS prev_year_sold,
    if(prev_month_sold > 0, (total_sold - prev_month_sold) / prev_month_sold, NULL) AS month_growth,
    if(prev_year_sold > 0, (total_sold - prev_year_sold) / prev_year_sold, NULL) AS year_growth
FROM series WINDOW months AS (PARTITION BY prod_id ORDER BY month_start)
"""


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's average sales relative to the product's monthly average."""
    return trends.compute_seasonal_index(TableFolder(spark, data_dir).read(SALES))


SEASONAL_INDEX_SQL = f"""
WITH {_PRODUCT_SERIES}
SELECT prod_id, month(month_start)::INT AS month, count(*)::INT AS year_count,
    avg(total_sold) AS avg_sold,
    if(mean_sold > 0, avg(total_sold) / mean_sold, NULL) AS season_index
FROM (SELECT *, avg(total_sold) OVER (PARTITION BY prod_id) AS mean_sold FROM series)
GROUP BY prod_id, month, mean_sold
"""


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's year-over-year growth into volume and price effects."""
    return trends.compute_price_volume_effects(TableFolder(spark, data_dir).read(SALES))


PRICE_VOLUME_EFFECTS_SQL = """
WITH years AS (
    SELECT prod_id, year(txn_date)::INT AS year, sum(qty) AS qty, sum(amount)::BIGINT AS sold
    FROM salestxn GROUP BY ALL
)
SELECT y.prod_id, y.year, y.sold AS total_sold, p.sold AS prev_year_sold,
    if(y.qty > 0 AND p.qty > 0, p.sold / p.qty * (y.qty - p.qty), NULL) AS volume_effect,
    y.sold - p.sold - volume_effect AS price_effect
FROM years y LEFT JOIN years p ON p.prod_id = y.prod_id AND p.year = y.year - 1
"""


def rep_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's year-to-date total, rank and rank change by month."""
    return trends.compute_rep_year_to_date(TableFolder(spark, data_dir).read(SALES))


REP_YEAR_TO_DATE_SQL = f"""
WITH {DETAILED_SALES},
totals AS (SELECT year, month, rep_id, sum(amount) AS sold FROM sales GROUP BY ALL),
spans AS (
    SELECT year, rep_id, min(month) AS opening, max(max(month)) OVER (PARTITION BY year) AS closing
    FROM totals GROUP BY year, rep_id
),
running AS (
    SELECT year, month, rep_id, coalesce(sold, 0)::BIGINT AS total_sold,
        (sum(sold) OVER (PARTITION BY year, rep_id ORDER BY month))::BIGINT AS ytd_sold
    FROM (SELECT year, rep_id, unnest(generate_series(opening, closing))::INT AS month FROM spans)
    LEFT JOIN totals USING (year, month, rep_id)
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY year, month ORDER BY ytd_sold DESC, rep_id)::INT AS rank
    FROM running
)
SELECT *, lag(rank) OVER (PARTITION BY year, rep_id ORDER BY month) - rank AS places_gained
FROM ranked
"""


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by sales within each year and compute their cumulative share of the total."""
    return accounts.customer_concentration(TableFolder(spark, data_dir).read(SALES))


CUSTOMER_CONCENTRATION_SQL = """
SELECT *, row_number() OVER largest AS rank, (sum(total_sold) OVER largest)::BIGINT AS running_sold,
    running_sold / nullif(sum(total_sold) OVER (PARTITION BY year), 0) AS running_share
FROM (
    SELECT year(txn_date)::INT AS year, cust_id, sum(amount)::BIGINT AS total_sold
    FROM salestxn GROUP BY ALL
)
WINDOW largest AS (PARTITION BY year ORDER BY total_sold DESC, cust_id)
"""


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for customer cohorts defined by month of first purchase."""
    return accounts.customer_cohorts(TableFolder(spark, data_dir).read(SALES))


CUSTOMER_COHORTS_SQL = """
WITH cohorts AS (
    SELECT cust_id, date_trunc('month', min(txn_date))::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM salestxn GROUP BY cust_id
)
SELECT cohort_month, date_diff('month', cohort_month, txn_date)::INT AS months_since, cohort_size,
    count(DISTINCT cust_id) AS active_customers, sum(amount)::BIGINT AS total_sold,
    active_customers / cohort_size AS retention
FROM salestxn JOIN cohorts USING (cust_id) GROUP BY cohort_month, months_since, cohort_size
"""


def rolling_active_customers(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Compute active customers and sales per region and day over a trailing ``days``-day window."""
    return accounts.rolling_active_customers(
        *read_tables(spark, data_dir, SALES, CUSTOMERS), days
    )


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH {DETAILED_SALES}
SELECT region, as_of, count(DISTINCT cust_id) AS active_customers, sum(amount)::BIGINT AS total_sold
FROM (SELECT region, cust_id, amount, txn_date + unnest(range(90))::INT AS as_of FROM sales)
WHERE as_of <= (SELECT max(txn_date) FROM salestxn) GROUP BY ALL
"""


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct customers per product and period."""
    monthly_sketches = sketches.monthly_customer_sketches(
        TableFolder(spark, data_dir).read(SALES)
    )
    stored_sketches = open_store(spark, output).replace(
        CUSTOMER_SKETCHES, monthly_sketches
    )
    return sketches.distinct_customers_by_period(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sale amount quantiles per region and year."""
    return sketches.amount_quantiles(*read_tables(spark, data_dir, SALES, CUSTOMERS))


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, share: float = 0.02
) -> DataFrame:
    """Find each rep's heavy hitters: customers with at least ``share`` of the rep's sales."""
    return sketches.heavy_hitter_customers(
        TableFolder(spark, data_dir).read(SALES), share
    )
