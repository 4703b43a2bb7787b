"""Data mining and machine learning queries over the sales history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import (
    baskets,
    churn,
    forecast,
    recommendations,
    segments,
    swings,
)
from tallyhouse.operators import matching
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, REPS, SALES
from tallyhouse.sources.tables import TableFolder, read_tables


def customer_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate customers whose names differ by typos, case or whitespace."""
    return matching.customer_name_clusters(TableFolder(spark, data_dir).read(CUSTOMERS))


def rep_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reps with overlapping accounts for comparison with their assigned territories."""
    return matching.rep_overlap_groups(*read_tables(spark, data_dir, SALES, REPS))


REP_OVERLAP_GROUPS_SQL = """
WITH RECURSIVE
accounts AS (SELECT DISTINCT rep_id, cust_id FROM salestxn),
sized AS (SELECT *, count(*) OVER (PARTITION BY rep_id) AS account_count FROM accounts),
links AS (
    SELECT a.rep_id, b.rep_id AS partner
    FROM sized a JOIN sized b ON a.cust_id = b.cust_id AND a.rep_id <> b.rep_id
    GROUP BY a.rep_id, b.rep_id, a.account_count, b.account_count
    HAVING count(*) >= 3 AND count(*) * 100 >= 15 * (a.account_count + b.account_count - count(*))
),
reach(origin, rep_id) AS (
    SELECT DISTINCT rep_id, rep_id FROM accounts
    UNION SELECT origin, partner FROM reach JOIN links USING (rep_id)
)
SELECT rep_id, territory, account_count,
    (SELECT count(*) FROM links WHERE links.rep_id = r.rep_id) AS link_count,
    (SELECT min(reach.rep_id) FROM reach WHERE origin = r.rep_id) AS group_id,
    (SELECT count(*) FROM reach WHERE origin = r.rep_id) AS group_size
FROM (SELECT DISTINCT rep_id, account_count FROM sized) r LEFT JOIN reps USING (rep_id)
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products bought by the same customer on the same day."""
    return baskets.frequent_product_sets(TableFolder(spark, data_dir).read(SALES))


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE
items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY cust_id, txn_date) AS basket, prod_id
    FROM salestxn WHERE qty > 0
),
total AS (SELECT max(basket) AS baskets FROM items),
held(basket, prod_ids, set_size, highest) AS (
    SELECT basket, prod_id::VARCHAR, 1, prod_id FROM items
    UNION ALL
    SELECT basket, prod_ids || ',' || prod_id, set_size + 1, prod_id
    FROM held JOIN items USING (basket) WHERE prod_id > highest
    QUALIFY count(*) OVER (PARTITION BY prod_ids, prod_id) * 500
        >= greatest(2500, (SELECT baskets FROM total))
)
SELECT prod_ids, set_size, count(*) AS basket_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM held WHERE set_size >= 2 GROUP BY prod_ids, set_size
"""


def forecast_product_demand(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Forecast each product's monthly unit sales for ``year`` from prior years."""
    return forecast.forecast_product_demand(
        TableFolder(spark, data_dir).read(SALES), year
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(TableFolder(spark, data_dir).read(SALES))


def customer_churn(
    spark: SparkSession, data_dir: str, cutoff: str = "2022-07-01"
) -> DataFrame:
    """Score each customer's risk of churn: no purchases in the six months from ``cutoff``."""
    sales = TableFolder(spark, data_dir).read(SALES)
    return churn.predict_customer_churn(sales, date.fromisoformat(cutoff))


def product_recommendations(
    spark: SparkSession, data_dir: str, year: int = 2022
) -> DataFrame:
    """Recommend five products per customer for ``year``, based on purchases in prior years."""
    sales = TableFolder(spark, data_dir).read(SALES)
    purchases = sales.filter(f"qty > 0 AND txn_date < DATE'{year:04d}-01-01'")
    return recommendations.recommend_products(purchases)


def explain_monthly_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each year's peak and lowest month to trend, seasonality and dimension members."""
    tables = read_tables(spark, data_dir, SALES, PRODUCTS, CUSTOMERS, REPS)
    return swings.explain_monthly_swings(*tables)
