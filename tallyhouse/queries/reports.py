"""Standard reporting queries and the sales report, computed from the stored sales.

Individual queries do not need a fact table: they push filters down to the sales scan and aggregate
directly to the required grain.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import in_years, with_calendar_columns
from tallyhouse.operators import reports
from tallyhouse.operators.dimensions import product_names, with_region
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans import report, warehouse
from tallyhouse.queries.shared_sql import DETAILED_SALES, REP_YEARS
from tallyhouse.queries.workspace import REPORT_PRODUCT, REPORT_YEAR, open_store
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, REP_FACTS, REPS, SALES
from tallyhouse.sources.tables import TableFolder, read_tables


def _to_fact_rows(sales: DataFrame, year: int | None = None) -> DataFrame:
    filtered_sales = sales if year is None else sales.filter(in_years([year]))
    return with_calendar_columns(filtered_sales).withColumnRenamed(
        "amount", "total_sold"
    )


def _aggregate_product_quarters(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    totals = reports.totals_by(_to_fact_rows(sales, year), "year", "quarter", "prod_id")
    return totals.join(product_names(products), "prod_id", "left")


def _aggregate_rep_years(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    sales, reps = read_tables(spark, data_dir, SALES, REPS)
    return reports.totals_by(_to_fact_rows(sales, year), "year", "rep_id").join(
        reps, "rep_id", "left"
    )


def quarterly_sales(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return total sales per quarter of ``year``."""
    facts = _to_fact_rows(TableFolder(spark, data_dir).read(SALES), year)
    return reports.quarterly_sales(facts, year).drop("fact_rows")


QUARTERLY_SALES_SQL = f"""
WITH {DETAILED_SALES}
SELECT quarter, sum(amount)::BIGINT AS total_sold FROM sales WHERE year = {REPORT_YEAR} GROUP BY ALL
"""


def quarterly_product_sales(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    product: str = REPORT_PRODUCT,
) -> DataFrame:
    """Return total sales per quarter of ``year`` for ``product``, matched by exact name."""
    sales, products = read_tables(spark, data_dir, SALES, PRODUCTS)
    product_sales = lookup(
        sales, products.filter(F.col("prod") == product), "prod_id", "left_semi"
    )
    return reports.quarterly_sales(_to_fact_rows(product_sales, year), year).drop(
        "fact_rows"
    )


QUARTERLY_PRODUCT_SALES_SQL = f"""
WITH {DETAILED_SALES}
SELECT quarter, sum(amount)::BIGINT AS total_sold
FROM sales WHERE year = {REPORT_YEAR} AND prod_name = '{REPORT_PRODUCT}' GROUP BY ALL
"""


def best_product(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the product with the highest total sales in ``year``."""
    return reports.best_product(
        _aggregate_product_quarters(spark, data_dir, year), year
    ).drop("fact_rows")


BEST_PRODUCT_SQL = f"""
WITH {DETAILED_SALES}
SELECT prod_name, sum(amount)::BIGINT AS total_sold
FROM sales WHERE year = {REPORT_YEAR} GROUP BY ALL
ORDER BY total_sold DESC, prod_name NULLS LAST LIMIT 1
"""


def rep_sales(spark: SparkSession, data_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Return total sales per rep in ``year``."""
    return reports.rep_sales(_aggregate_rep_years(spark, data_dir, year), year).drop(
        "fact_rows"
    )


REP_SALES_SQL = f"""
WITH {REP_YEARS}
SELECT rep_id, first_name, last_name, total_sold FROM rep_years WHERE year = {REPORT_YEAR}
"""


def top_reps_global_limit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the first ``k`` rep-year rows overall, ordered by year, then total descending."""
    return reports.top_reps_global_limit(_aggregate_rep_years(spark, data_dir), k)


TOP_REPS_GLOBAL_LIMIT_SQL = f"""
WITH {REP_YEARS}
SELECT * EXCLUDE (rank) FROM rep_years ORDER BY year, rank LIMIT 5
"""


def top_reps_per_year(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank the top ``k`` reps per year by total sales."""
    return reports.top_reps_per_year(_aggregate_rep_years(spark, data_dir), k)


TOP_REPS_PER_YEAR_SQL = f"WITH {REP_YEARS} SELECT * FROM rep_years WHERE rank <= 5"


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales totals in chronological order, with a date and label for charting."""
    return reports.monthly_sales(
        _to_fact_rows(TableFolder(spark, data_dir).read(SALES))
    )


MONTHLY_SALES_SQL = """
SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month,
    date_trunc('month', txn_date)::DATE AS month_start, strftime(txn_date, '%b %Y') AS label,
    sum(amount)::BIGINT AS total_sold
FROM salestxn GROUP BY ALL ORDER BY month_start
"""


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's peak month, lowest month and mean monthly total."""
    return reports.monthly_summary(
        _to_fact_rows(TableFolder(spark, data_dir).read(SALES))
    )


MONTHLY_SUMMARY_SQL = f"""
SELECT year, first(month ORDER BY total_sold DESC, month) AS peak_month,
    max(total_sold) AS peak_sold, first(month ORDER BY total_sold, month) AS low_month,
    min(total_sold) AS low_sold, avg(total_sold) AS avg_sold
FROM ({MONTHLY_SALES_SQL}) GROUP BY year
"""


def territory_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each territory's sales share, top rep and number of top-five reps per year."""
    return reports.territory_leaders(_aggregate_rep_years(spark, data_dir))


TERRITORY_LEADERS_SQL = f"""
WITH {REP_YEARS}
SELECT year, territory, count(*) AS rep_count, sum(total_sold)::BIGINT AS total_sold,
    sum(total_sold) / nullif(sum(sum(total_sold)) OVER (PARTITION BY year), 0) AS share,
    arg_min(rep_id, rank) AS leader_id, arg_min(total_sold, rank) AS leader_sold,
    count(*) FILTER (rank <= 5)::INT AS top_five_count
FROM rep_years GROUP BY year, territory
"""


def top_products_per_region(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Rank the top ``k`` products per region and quarter, with their share of sales."""
    sales, products, customers = read_tables(
        spark, data_dir, SALES, PRODUCTS, CUSTOMERS
    )
    facts = _to_fact_rows(
        with_region(sales, customers, "txn_date", "prod_id", "amount")
    )
    top_products = reports.top_products_per_region(facts, k)
    return top_products.join(product_names(products), "prod_id", "left").selectExpr(
        "year",
        "quarter",
        "region",
        "rank",
        "prod_id",
        "prod_name",
        "total_sold",
        "share",
    )


TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {DETAILED_SALES}
SELECT year, quarter, region,
    row_number() OVER (market ORDER BY sum(amount) DESC, prod_id)::INT AS rank, prod_id, prod_name,
    sum(amount)::BIGINT AS total_sold,
    sum(amount) / nullif(sum(sum(amount)) OVER market, 0) AS share
FROM sales GROUP BY year, quarter, region, prod_id, prod_name
WINDOW market AS (PARTITION BY year, quarter, region)
QUALIFY rank <= 5
"""


def sales_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the rep facts, write the report's two sections from them, and return both."""
    store = open_store(spark, output)
    warehouse.refresh_facts(TableFolder(spark, data_dir), store, [REP_FACTS])
    report.write_report(store, store)
    return report.read_report(store)


SALES_REPORT_SQL = f"""
SELECT section, line_no::INT AS line_no, year, rep_id, first_name, last_name, territory, month,
    month_start, label, total_sold
FROM (
    SELECT 'top_reps' AS section,
        row_number() OVER (ORDER BY year, total_sold DESC, rep_id) AS line_no, *
    FROM ({TOP_REPS_GLOBAL_LIMIT_SQL})
    UNION ALL BY NAME
    SELECT 'monthly' AS section, row_number() OVER (ORDER BY month_start) AS line_no, *
    FROM ({MONTHLY_SALES_SQL})
)
"""
