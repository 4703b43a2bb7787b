"""Queries that build, update, verify and publish the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import facts, reports, star
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans import increments, members, migration, warehouse
from tallyhouse.queries.shared_sql import DETAILED_SALES, MONTHLY_FACTS, TYPED_RECORDS
from tallyhouse.queries.workspace import (
    REPORT_PRODUCT,
    REPORT_YEAR,
    open_store,
    open_seeded_store,
)
from tallyhouse.schemas import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REP_FILES,
    REPS,
    SALES,
    SALES_CUBE,
    TXN_RECORDS,
)
from tallyhouse.sources.database import Database, embedded_database
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import TableFolder, read_tables


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
    product: str = REPORT_PRODUCT,
) -> DataFrame:
    """Rebuild both fact tables, then run the four standard reporting queries against them."""
    source = TableFolder(spark, data_dir)
    target = open_store(spark, output)
    return warehouse.load_warehouse(source, target, year, product)


LOAD_WAREHOUSE_SQL = f"""
WITH {MONTHLY_FACTS},
in_year AS (SELECT * FROM product_facts WHERE year = {REPORT_YEAR})
SELECT 'rep_sales' AS answer, rep_id::VARCHAR AS item, first_name, last_name,
    sum(total_sold)::BIGINT AS total_sold, count(*) AS fact_rows
FROM rep_facts WHERE year = {REPORT_YEAR} GROUP BY ALL
UNION ALL
SELECT 'quarterly_sales', quarter, NULL, NULL, sum(total_sold)::BIGINT, count(*)
FROM in_year GROUP BY quarter
UNION ALL
SELECT 'quarterly_product_sales', quarter, NULL, NULL, sum(total_sold)::BIGINT, count(*)
FROM in_year WHERE prod_name = '{REPORT_PRODUCT}' GROUP BY quarter
UNION ALL
(SELECT 'best_product', prod_name, NULL, NULL, sum(total_sold)::BIGINT AS sold, count(*)
 FROM in_year GROUP BY prod_name ORDER BY sold DESC, prod_name NULLS LAST LIMIT 1)
"""


def build_product_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sales per product and customer, with the customer's region."""
    target = open_store(spark, output)
    warehouse.refresh_facts(TableFolder(spark, data_dir), target, [PRODUCT_FACTS])
    return target.read(PRODUCT_FACTS)


BUILD_PRODUCT_FACTS_SQL = (
    f"WITH {MONTHLY_FACTS} SELECT * EXCLUDE (cust_id) FROM product_facts"
)


def build_rep_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sales per rep and product, with the rep's name and territory."""
    target = open_store(spark, output)
    warehouse.refresh_facts(TableFolder(spark, data_dir), target, [REP_FACTS])
    return target.read(REP_FACTS)


BUILD_REP_FACTS_SQL = f"WITH {MONTHLY_FACTS} SELECT * EXCLUDE (prod_id) FROM rep_facts"


def merge_rep_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge staged records into the stored rep facts and return each row with its outcome."""
    source = TableFolder(spark, data_dir)
    target = open_store(spark, output)
    if not target.has(REP_FACTS):
        warehouse.refresh_facts(source, target, [REP_FACTS])
    changes = warehouse.merge_rep_facts(
        source.read(TXN_RECORDS), source.read(REPS), target
    )
    outcomes = changes.select(*facts.REP_FACT_KEY, "outcome")
    merged = target.read(REP_FACTS).join(outcomes, facts.REP_FACT_KEY, "left")
    return merged.selectExpr(
        *REP_FACTS.columns, "coalesce(outcome, 'unchanged') AS outcome"
    )


MERGE_REP_FACTS_SQL = f"""
WITH {MONTHLY_FACTS}, {TYPED_RECORDS},
additions AS (
    SELECT rep_id, year(txn_date)::INT AS year, month(txn_date)::INT AS month, prod AS prod_name,
        sum(amount)::BIGINT AS added
    FROM valid GROUP BY ALL
),
merged AS (
    SELECT rep_id, year, month, prod_name, total_sold AS stored, added
    FROM rep_facts FULL JOIN additions USING (rep_id, year, month, prod_name)
)
SELECT rep_id, first_name, last_name, territory, year, 'Q' || (month + 2) // 3 AS quarter, month,
    prod_name, coalesce(stored, 0) + coalesce(added, 0) AS total_sold,
    CASE WHEN stored IS NULL THEN 'inserted' WHEN added IS NULL THEN 'unchanged'
        ELSE 'updated' END AS outcome
FROM merged LEFT JOIN reps USING (rep_id)
"""


def relabel_rep_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the new roster to the stored rep facts and compare old and new territory totals."""
    source = TableFolder(spark, data_dir)
    store = open_seeded_store(spark, data_dir, output, REPS)
    if not store.has(REP_FACTS):
        warehouse.refresh_facts(source, store, [REP_FACTS])
    previous_facts = store.read(REP_FACTS)
    members.upsert_reps(members.read_roster(source.read(REP_FILES)), store)
    warehouse.relabel_rep_facts(store.read(REPS), store)
    return reports.compare_totals(
        previous_facts, store.read(REP_FACTS), "year", "territory"
    )


@scratch_scope()
def refresh_product_fact_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load late-arriving sales, rebuild only the affected product fact years, and return totals."""
    source = TableFolder(spark, data_dir)
    store = open_seeded_store(spark, data_dir, output, PRODUCTS, CUSTOMERS, SALES)
    target = open_store(spark, f"{store.location}/warehouse")
    pre_load_snapshot = store.begin()

    def initialize_facts() -> None:
        if not target.has(PRODUCT_FACTS):
            warehouse.refresh_facts(pre_load_snapshot, target, [PRODUCT_FACTS])

    late_records = source.read(TXN_RECORDS)
    run_in_parallel(
        spark,
        initialize_facts,
        lambda: increments.load_known_sales(late_records, store),
    )
    rebuilt_years = warehouse.refresh_changed_years(store, target, PRODUCT_FACTS)
    totals = reports.totals_by(target.read(PRODUCT_FACTS), "year", "month", "region")
    is_rebuilt = F.col("year").isin(rebuilt_years).alias("rebuilt")
    return totals.select(
        "year", "month", "region", "fact_rows", "total_sold", is_rebuilt
    )


REFRESH_PRODUCT_FACT_YEARS_SQL = f"""
WITH {TYPED_RECORDS},
late AS (
    SELECT prod_id, cust_id, txn_date, amount
    FROM valid JOIN products USING (prod) JOIN customers USING (cust)
),
everything AS (SELECT prod_id, cust_id, txn_date, amount FROM salestxn UNION ALL FROM late),
totals AS (
    SELECT year(txn_date)::INT AS year, month(txn_date)::INT AS month, country AS region,
        count(DISTINCT (prod_id, cust_id)) AS fact_rows, sum(amount)::BIGINT AS total_sold
    FROM everything LEFT JOIN customers USING (cust_id) GROUP BY ALL
)
SELECT *, year IN (SELECT year(txn_date) FROM late) AS rebuilt FROM totals
"""


def publish_facts_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    output: str | None = None,
) -> DataFrame:
    """Overwrite both fact tables in a database (embedded by default) and read them back."""
    database, target = database or embedded_database(spark), open_store(spark, output)
    warehouse.refresh_facts(TableFolder(spark, data_dir), target)
    migration.publish_facts(target, database)
    return facts.union_facts(
        *(database.read(table, "month") for table in warehouse.FACT_TABLES)
    )


PUBLISH_FACTS_TO_DATABASE_SQL = f"""
WITH {MONTHLY_FACTS}
SELECT fact_table, prod_id, region, rep_id, first_name, last_name, territory, year, quarter, month,
    prod_name, total_sold
FROM (
    SELECT 'product_facts' AS fact_table, * FROM product_facts
    UNION ALL BY NAME
    SELECT 'rep_facts' AS fact_table, * EXCLUDE (prod_id) FROM rep_facts
)
"""


def build_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sales as a star schema and return the facts joined to their dimensions."""
    target = open_store(spark, output)
    warehouse.build_star_schema(TableFolder(spark, data_dir), target)
    grain = ["year", "month", "prod_id", "rep_id", "region"]
    attributes = ["region_id", "quarter", "prod_name", "territory"]
    measures = ["sale_count", "total_qty", "total_sold"]
    return warehouse.read_star_schema(target).selectExpr(*grain, *attributes, *measures)


BUILD_STAR_SCHEMA_SQL = f"""
WITH {DETAILED_SALES},
regions AS (
    SELECT country AS region, row_number() OVER (ORDER BY country) AS place
    FROM customers GROUP BY country
)
SELECT year, month, prod_id, rep_id, region, coalesce(place, 0) AS region_id, quarter, prod_name,
    territory, count(*) AS sale_count, sum(qty)::BIGINT AS total_qty,
    sum(amount)::BIGINT AS total_sold
FROM sales LEFT JOIN regions USING (region) GROUP BY ALL
"""


def sales_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of sales totals over year, product, region and territory."""
    cube = star.build_sales_cube(
        *read_tables(spark, data_dir, SALES, PRODUCTS, CUSTOMERS, REPS)
    )
    return open_store(spark, output).replace(SALES_CUBE, cube)


SALES_CUBE_SQL = f"""
WITH {DETAILED_SALES}
SELECT lpad(bin(15 - grouping(year, prod_name, region, territory)), 4, '0') AS grain,
    year, prod_name, region, territory, count(*) AS sale_count, sum(amount)::BIGINT AS total_sold
FROM sales GROUP BY CUBE (year, prod_name, region, territory) HAVING count(*) > 0
"""


def reconcile_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh both fact tables and reconcile their monthly totals against the source sales."""
    source = TableFolder(spark, data_dir)
    target = open_store(spark, output)
    warehouse.refresh_facts(source, target)
    return warehouse.reconcile(source, target)


RECONCILE_FACTS_SQL = f"""
WITH {DETAILED_SALES}
SELECT year, month, count(*) AS sale_count, sum(amount)::BIGINT AS sales_total,
    count(DISTINCT (prod_id, cust_id)) AS product_fact_rows, sales_total AS product_fact_total,
    count(DISTINCT (rep_id, prod_id)) AS rep_fact_rows, sales_total AS rep_fact_total,
    sum(if(prod_name IS NULL, amount, 0))::BIGINT AS no_product_total,
    sum(if(region IS NULL, amount, 0))::BIGINT AS no_region_total,
    sum(if(territory IS NULL, amount, 0))::BIGINT AS no_rep_total
FROM sales GROUP BY year, month
"""


def preview_facts(
    spark: SparkSession,
    data_dir: str,
    rows_per_table: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Return a few rows of each fact table, read from ``output`` or computed if not stored."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    fact_tables = [
        (
            store.read(table)
            if store.has(table)
            else warehouse.compute_facts(source, table)
        )
        for table in warehouse.FACT_TABLES
    ]
    return facts.preview(*fact_tables, rows_per_table)
