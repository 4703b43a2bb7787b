"""Data quality checks for the input feed and the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import constraints, facts, feed_audits, sales_audits
from tallyhouse.operators.records import find_field_errors
from tallyhouse.operators.roster import with_rep_keys
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans import members, quarantine, warehouse
from tallyhouse.queries.shared_sql import MONTHLY_FACTS, TYPED_RECORDS
from tallyhouse.queries.workspace import REPORT_YEAR, open_store
from tallyhouse.schemas import (
    CUSTOMERS,
    INVALID_RECORDS,
    PRODUCTS,
    RECORD_KEY,
    REP_FILES,
    REPS,
    SALES,
    TXN_RECORDS,
    Table,
)
from tallyhouse.sources.tables import TableFolder, read_tables


def check_not_null(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid staged records and list their missing or unparseable fields."""
    store = open_store(spark, output)
    quarantine.split_records(TableFolder(spark, data_dir).read(TXN_RECORDS), store)
    return find_field_errors(store.read(INVALID_RECORDS))


CHECK_NOT_NULL_SQL = f"""
WITH {TYPED_RECORDS},
fields AS (
    SELECT src_file, src_pos,
        unnest(['cust', 'prod', 'txn_date', 'rep_id', 'qty', 'amount']) AS field,
        unnest([r.cust, r.prod, r.txn_date, r.rep_id, r.qty, r.amount]) AS raw_text,
        unnest([r.cust <> '', r.prod <> '', t.txn_date IS NOT NULL, t.rep_id IS NOT NULL,
                t.qty IS NOT NULL, t.amount IS NOT NULL]) AS fine
    FROM records r JOIN typed t USING (src_file, src_pos)
)
SELECT src_file, src_pos, field, raw_text, if(raw_text <> '', 'unreadable', 'missing') AS reason
FROM fields WHERE fine IS NOT TRUE
"""


def check_files_loadable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each staged file as a whole, for teams that disallow partial loads."""
    return feed_audits.validate_files(
        *read_tables(spark, data_dir, TXN_RECORDS, CUSTOMERS)
    )


CHECK_FILES_LOADABLE_SQL = f"""
WITH {TYPED_RECORDS},
marked AS (
    SELECT src_file, src_pos, r.cust, valid.cust IS NULL AS invalid,
        r.cust <> '' AND r.cust NOT IN (SELECT cust FROM customers)
            AND count(nullif(r.country, '')) OVER (PARTITION BY src_file, r.cust) = 0 AS countryless
    FROM records r LEFT JOIN valid USING (src_file, src_pos)
)
SELECT src_file, count(*) AS record_count, count(*) FILTER (invalid) AS invalid_count,
    min(src_pos) FILTER (invalid) AS first_invalid_pos,
    count(DISTINCT cust) FILTER (countryless) AS countryless_count,
    invalid_count = 0 AND countryless_count = 0 AS accepted
FROM marked GROUP BY src_file
"""


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys and names in the stored tables, the roster and the staged records."""
    source = TableFolder(spark, data_dir)
    duplicates_by_check = {
        f"{table.name}.{key}": constraints.find_duplicate_keys(source.read(table), key)
        for table in (PRODUCTS, CUSTOMERS, REPS)
        for key in table.unique
    }
    roster = with_rep_keys(members.scan_roster(source.read(REP_FILES)).records)
    duplicates_by_check |= {
        "salestxn.txn_id": constraints.find_duplicate_serial_keys(
            source.read(SALES), "txn_id"
        ),
        "txn_records.position": constraints.find_duplicate_keys(
            source.read(TXN_RECORDS), *RECORD_KEY
        ),
        "roster.rep_id": constraints.find_duplicate_keys(
            roster.filter("rep_id IS NOT NULL"), "rep_id"
        ),
    }
    key_value_expr = "concat_ws('#', * EXCEPT (occurrences)) AS key_value"
    check_results = [
        df.selectExpr(f"'{name}' AS check_name", key_value_expr, "occurrences")
        for name, df in duplicates_by_check.items()
    ]
    return reduce(DataFrame.union, check_results)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored sales whose product, customer or rep does not exist."""
    source = TableFolder(spark, data_dir)
    return constraints.find_orphan_sales(
        source.read(SALES), warehouse.read_parent_tables(source)
    )


CHECK_FOREIGN_KEYS_SQL = """
SELECT txn_id, 'prod_id' AS field, prod_id AS missing_key, amount
FROM salestxn ANTI JOIN products USING (prod_id)
UNION ALL
SELECT txn_id, 'cust_id', cust_id, amount FROM salestxn ANTI JOIN customers USING (cust_id)
UNION ALL
SELECT txn_id, 'rep_id', rep_id, amount FROM salestxn ANTI JOIN reps USING (rep_id)
"""


def check_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the surrogate key sequences, which indicate missing rows."""

    def find_table_gaps(table: Table) -> DataFrame:
        gaps = constraints.find_key_gaps(
            TableFolder(spark, data_dir).read(table), table.serial_key
        )
        return gaps.selectExpr(f"'{table.name}' AS table_name", "*")

    checks = [partial(find_table_gaps, table) for table in (PRODUCTS, CUSTOMERS, SALES)]
    return reduce(DataFrame.union, run_in_parallel(spark, *checks))


CHECK_KEY_GAPS_SQL = """
WITH used AS (
    SELECT 'products' AS table_name, prod_id AS id FROM products
    UNION SELECT 'customers', cust_id FROM customers
    UNION SELECT 'salestxn', txn_id FROM salestxn
)
SELECT table_name, lag(id, 1, 0) OVER (PARTITION BY table_name ORDER BY id) + 1 AS gap_start,
    id - 1 AS gap_end, id - gap_start AS missing_count
FROM used WHERE id >= 1 QUALIFY missing_count > 0
"""


def check_warehouse_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows that exceed database limits of 32-bit totals or 255-character strings."""
    source = TableFolder(spark, data_dir)
    fact_tables = [
        warehouse.compute_facts(source, table) for table in warehouse.FACT_TABLES
    ]
    return facts.find_warehouse_limit_violations(*fact_tables)


CHECK_WAREHOUSE_LIMITS_SQL = f"""
WITH {MONTHLY_FACTS},
measured AS (
    SELECT 'product_facts' AS fact_table, prod_id, cust_id AS party_id, year, month, total_sold,
        greatest(length(prod_name), length(region), 0) AS longest
    FROM product_facts
    UNION ALL
    SELECT 'rep_facts', prod_id, rep_id, year, month, total_sold,
        greatest(length(prod_name), length(first_name), length(last_name), length(territory), 0)
    FROM rep_facts
)
SELECT * EXCLUDE (longest), try_cast(total_sold AS INT) IS NULL AS too_large,
    longest > 255 AS too_long
FROM measured WHERE too_large OR too_long
"""


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged countries that conflict with a customer's stored or first-seen country."""
    return feed_audits.find_country_conflicts(
        *read_tables(spark, data_dir, TXN_RECORDS, CUSTOMERS)
    )


CUSTOMER_COUNTRY_CONFLICTS_SQL = """
WITH stated AS (
    SELECT cust, src_file, r.country AS stated_country, c.country IS NOT NULL AS is_stored,
        coalesce(c.country, first(r.country) OVER (PARTITION BY cust ORDER BY src_file, src_pos))
            AS kept_country
    FROM (SELECT DISTINCT * FROM txn_records) r LEFT JOIN customers c USING (cust)
    WHERE cust <> '' AND r.country <> ''
)
SELECT cust, stated_country, kept_country, is_stored, count(*) AS record_count,
    min(src_file) AS first_file
FROM stated WHERE stated_country <> kept_country GROUP BY ALL
"""


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products and customers whose names differ only in case or spacing."""
    source = TableFolder(spark, data_dir)
    dimensions = {table: source.read(table) for table in (PRODUCTS, CUSTOMERS)}
    return sales_audits.find_name_variants(source.read(SALES), dimensions)


NAME_VARIANTS_SQL = """
WITH members AS (
    SELECT 'products' AS table_name, prod_id AS member_id, prod AS member_name,
        coalesce(sum(amount), 0)::BIGINT AS total_sold
    FROM products LEFT JOIN salestxn USING (prod_id) GROUP BY ALL
    UNION ALL
    SELECT 'customers', cust_id, cust, coalesce(sum(amount), 0)::BIGINT
    FROM customers LEFT JOIN salestxn USING (cust_id) GROUP BY ALL
)
SELECT table_name, member_id, member_name, min(member_id) OVER twins AS group_id, total_sold,
    (sum(total_sold) OVER twins)::BIGINT AS group_sold
FROM members
WINDOW twins AS (
    PARTITION BY table_name, lower(regexp_replace(trim(member_name, ' '), ' +', ' ', 'g'))
)
QUALIFY count(*) OVER twins > 1
"""


def duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored sales that are identical except for ``txn_id``."""
    return sales_audits.find_duplicate_sales(TableFolder(spark, data_dir).read(SALES))


DUPLICATE_SALES_SQL = """
SELECT min(txn_id) AS first_txn_id, max(txn_id) AS last_txn_id, prod_id, cust_id, rep_id, txn_date,
    qty, amount, count(*) AS copies, amount * (count(*) - 1) AS excess_amount
FROM salestxn GROUP BY prod_id, cust_id, rep_id, txn_date, qty, amount HAVING count(*) > 1
"""


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns that exceed a customer's purchases, indicating missing sales or a wrong key."""
    return sales_audits.find_excess_returns(TableFolder(spark, data_dir).read(SALES))


EXCESS_RETURNS_SQL = """
WITH returned AS (
    SELECT cust_id, prod_id, txn_date, -sum(qty)::BIGINT AS returned_qty
    FROM salestxn WHERE qty < 0 GROUP BY ALL
)
SELECT r.*, -sum(qty)::BIGINT AS excess_qty, max(s.txn_date) FILTER (qty > 0) AS last_purchase
FROM returned r JOIN salestxn s USING (cust_id, prod_id)
WHERE s.txn_date <= r.txn_date GROUP BY ALL HAVING sum(qty) < 0
"""


def late_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving records restate each month's total."""
    return feed_audits.late_sales_by_month(
        TableFolder(spark, data_dir).read(TXN_RECORDS)
    )


LATE_SALES_BY_MONTH_SQL = f"""
WITH {TYPED_RECORDS},
arrivals AS (
    SELECT date_trunc('month', txn_date)::DATE AS sale_month,
        date_trunc('month', arrived_at)::DATE AS arrival_month,
        count(*) AS record_count, sum(amount)::BIGINT AS total_sold
    FROM valid GROUP BY ALL
)
SELECT sale_month, arrival_month, date_diff('month', sale_month, arrival_month)::INT AS months_late,
    record_count, total_sold,
    (sum(total_sold) OVER (PARTITION BY sale_month ORDER BY arrival_month))::BIGINT AS known_total
FROM arrivals
"""


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely data entry errors: unit prices over 4x or under 1/4 the product-year median."""
    return sales_audits.find_unit_price_outliers(
        TableFolder(spark, data_dir).read(SALES)
    )


UNIT_PRICE_OUTLIERS_SQL = """
WITH priced AS (
    SELECT txn_id, prod_id, year(txn_date)::INT AS year, amount / qty AS unit_price
    FROM salestxn WHERE qty > 0 AND amount > 0
),
medians AS (
    SELECT prod_id, year, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY prod_id, year
)
SELECT priced.*, median_price, if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (prod_id, year)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
"""


def idle_members(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List products, customers and reps with no sales, and therefore no fact rows, in ``year``."""
    source = TableFolder(spark, data_dir)
    dimensions = {table: source.read(table) for table in (PRODUCTS, CUSTOMERS, REPS)}
    return sales_audits.find_inactive_members(source.read(SALES), dimensions, year)


IDLE_MEMBERS_SQL = f"""
WITH history AS (
    SELECT 'products' AS table_name, prod_id AS member_id, txn_date
    FROM products LEFT JOIN salestxn USING (prod_id)
    UNION ALL
    SELECT 'customers', cust_id, txn_date FROM customers LEFT JOIN salestxn USING (cust_id)
    UNION ALL
    SELECT 'reps', rep_id, txn_date FROM reps LEFT JOIN salestxn USING (rep_id)
)
SELECT table_name, member_id,
    max(txn_date) FILTER (year(txn_date) < {REPORT_YEAR}) AS last_sale_before,
    min(txn_date) FILTER (year(txn_date) > {REPORT_YEAR}) AS first_sale_after
FROM history GROUP BY ALL HAVING count(*) FILTER (year(txn_date) = {REPORT_YEAR}) = 0
"""
