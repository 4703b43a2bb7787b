"""Queries that load the normalized tables and return the stored results."""

import math
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.dimensions import with_dimension_attributes
from tallyhouse.plans import increments, load, members, quarantine, report
from tallyhouse.plans.normalize import LoadStopped
from tallyhouse.queries.shared_sql import TYPED_RECORDS
from tallyhouse.queries.workspace import open_store, open_seeded_store
from tallyhouse.schemas import (
    CUSTOMERS,
    LOAD_LOG,
    PRODUCTS,
    REP_FILES,
    REPS,
    SALES,
    TXN_FILES,
    TXN_RECORDS,
)
from tallyhouse.sources.drop_folder import filter_sales_files
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import TableFolder, read_tables


def load_xml_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the four normalized tables from XML; return the sales with dimension attributes."""
    store = open_store(spark, output)
    load.full_refresh(*read_tables(spark, data_dir, TXN_FILES, REP_FILES), store)
    return with_dimension_attributes(
        store.read(SALES), store.read(PRODUCTS), store.read(CUSTOMERS)
    )


def xml_to_top_reps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the XML files, build the rep facts and return the top five reps per year."""
    files, roster_files = read_tables(spark, data_dir, TXN_FILES, REP_FILES)
    return report.compute_top_reps_from_xml(
        files, roster_files, open_store(spark, output)
    )


def load_increment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged records incrementally; return the new sales with dimension attributes."""
    store = open_seeded_store(spark, data_dir, output, PRODUCTS, CUSTOMERS, SALES)
    new_sales = increments.load_increment(
        TableFolder(spark, data_dir).read(TXN_RECORDS), store
    )
    return with_dimension_attributes(
        new_sales, store.read(PRODUCTS), store.read(CUSTOMERS)
    )


# The ``added`` CTE holds the sales loaded from ``offered``, with keys after ``last_txn_id``.
ADDED_SALES = """
loaded AS (
    SELECT *, row_number() OVER (ORDER BY src_file, src_pos) AS place
    FROM offered r
    WHERE cust IN (SELECT cust FROM customers) OR EXISTS (
        FROM offered o WHERE o.cust = r.cust AND o.country <> '' AND o.src_file <= r.src_file
    )
),
all_products AS (
    SELECT * FROM products
    UNION ALL
    SELECT (SELECT coalesce(max(prod_id), 0) FROM products)
        + row_number() OVER (ORDER BY min(place)), prod
    FROM loaded ANTI JOIN products USING (prod) GROUP BY prod
),
all_customers AS (
    SELECT * FROM customers
    UNION ALL
    SELECT (SELECT coalesce(max(cust_id), 0) FROM customers)
        + row_number() OVER (ORDER BY min(place)), cust,
        arg_min(country, place) FILTER (country <> '')
    FROM loaded ANTI JOIN customers USING (cust) GROUP BY cust
),
added AS (
    SELECT src_file, src_pos, (FROM last_txn_id) + place AS txn_id, prod_id, cust_id, rep_id,
        txn_date, qty, amount, prod, cust, all_customers.country
    FROM loaded JOIN all_products USING (prod) JOIN all_customers USING (cust)
)"""

LOAD_INCREMENT_SQL = f"""
WITH {TYPED_RECORDS},
offered AS (FROM valid),
last_txn_id AS (SELECT coalesce(max(txn_id), 0) FROM salestxn),
{ADDED_SALES}
SELECT * EXCLUDE (src_file, src_pos) FROM added
"""


def plan_increment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry-run an incremental load: count the products, customers and sales it would add."""
    store = open_seeded_store(spark, data_dir, output, PRODUCTS, CUSTOMERS, SALES)
    return increments.plan_increment(
        TableFolder(spark, data_dir).read(TXN_RECORDS), store
    )


PLAN_INCREMENT_SQL = f"""
WITH added AS ({LOAD_INCREMENT_SQL})
SELECT 'products' AS table_name, count(DISTINCT prod_id) AS new_rows,
    (SELECT coalesce(max(prod_id), 0) + 1 FROM products) AS next_key
FROM added ANTI JOIN products USING (prod_id)
UNION ALL
SELECT 'customers', count(DISTINCT cust_id), (SELECT coalesce(max(cust_id), 0) + 1 FROM customers)
FROM added ANTI JOIN customers USING (cust_id)
UNION ALL
SELECT 'salestxn', count(*), (SELECT coalesce(max(txn_id), 0) + 1 FROM salestxn) FROM added
"""


def resume_stopped_load(
    spark: SparkSession, data_dir: str, batches: int = 3, output: str | None = None
) -> DataFrame:
    """Simulate recovery: stop a load during its second batch, resume it and return the load log."""
    files = TableFolder(spark, data_dir).read(TXN_FILES)
    store = open_store(spark, output)
    files_per_batch = max(1, math.ceil(filter_sales_files(files).count() / batches))
    with suppress(LoadStopped):
        load.load_new_files(
            files, store, files_per_batch, should_stop=lambda: store.has(LOAD_LOG)
        )

    reopened_store = TableStore(spark, store.location)
    load.load_new_files(files, reopened_store, files_per_batch)
    return reopened_store.read(LOAD_LOG).filter("status <> 'malformed'").drop("status")


def build_reps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the rep table with the first complete roster entry for each key."""
    store = open_store(spark, output)
    members.replace_reps(
        members.read_roster(TableFolder(spark, data_dir).read(REP_FILES)), store
    )
    return store.read(REPS)


def upsert_reps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the roster into the rep table, retaining reps who are no longer on the roster."""
    roster = members.read_roster(TableFolder(spark, data_dir).read(REP_FILES))
    return members.upsert_reps(roster, open_seeded_store(spark, data_dir, output, REPS))


def build_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new products from the staged records, and return the full product table."""
    store = open_seeded_store(spark, data_dir, output, PRODUCTS)
    last_key = members.extend_products(
        TableFolder(spark, data_dir).read(TXN_RECORDS), store
    )
    return store.read(PRODUCTS).selectExpr("*", f"prod_id > {last_key} AS is_new")


BUILD_PRODUCTS_SQL = """
SELECT prod_id, prod, false AS is_new FROM products
UNION ALL
SELECT (SELECT coalesce(max(prod_id), 0) FROM products)
    + row_number() OVER (ORDER BY min((src_file, src_pos))), prod, true
FROM txn_records ANTI JOIN products USING (prod)
WHERE prod <> ''
GROUP BY prod
"""


def build_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new customers that have a country, and return the full customer table."""
    store = open_seeded_store(spark, data_dir, output, CUSTOMERS)
    last_key = members.extend_customers(
        TableFolder(spark, data_dir).read(TXN_RECORDS), store
    )
    return store.read(CUSTOMERS).selectExpr("*", f"cust_id > {last_key} AS is_new")


BUILD_CUSTOMERS_SQL = """
WITH entries AS (
    SELECT cust, src_file, country AS first_country
    FROM txn_records ANTI JOIN customers USING (cust)
    WHERE cust <> '' AND country <> ''
    QUALIFY row_number() OVER (PARTITION BY cust ORDER BY src_file, src_pos) = 1
)
SELECT cust_id, cust, country, false AS is_new FROM customers
UNION ALL
SELECT (SELECT coalesce(max(cust_id), 0) FROM customers)
    + row_number() OVER (ORDER BY src_file, min(src_pos)), cust, first_country, true
FROM entries JOIN txn_records USING (cust, src_file)
GROUP BY cust, src_file, first_country
"""


def build_salestxn(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged sales of known products and customers, and quarantine the rest."""
    store = open_seeded_store(spark, data_dir, output, PRODUCTS, CUSTOMERS, SALES)
    return increments.load_known_sales(
        TableFolder(spark, data_dir).read(TXN_RECORDS), store
    )


BUILD_SALESTXN_SQL = f"""
WITH {TYPED_RECORDS},
keyed AS (
    SELECT valid.*, prod_id, cust_id, prod_id IS NOT NULL AND cust_id IS NOT NULL AS known
    FROM valid LEFT JOIN products USING (prod) LEFT JOIN customers USING (cust)
)
SELECT src_file, src_pos,
    CASE WHEN known THEN (SELECT coalesce(max(txn_id), 0) FROM salestxn)
        + row_number() OVER (PARTITION BY known ORDER BY src_file, src_pos) END AS txn_id,
    prod_id, cust_id, rep_id, txn_date, qty, amount
FROM keyed
"""


@scratch_scope()
def retry_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the sales of known products and customers, then retry the quarantined records."""
    store = open_seeded_store(spark, data_dir, output, PRODUCTS, CUSTOMERS, SALES)
    increments.load_known_sales(TableFolder(spark, data_dir).read(TXN_RECORDS), store)
    recovered_sales = quarantine.retry_rejected(store)
    return with_dimension_attributes(
        recovered_sales, store.read(PRODUCTS), store.read(CUSTOMERS)
    )


RETRY_REJECTED_RECORDS_SQL = f"""
WITH {TYPED_RECORDS},
known AS (FROM valid SEMI JOIN products USING (prod) SEMI JOIN customers USING (cust)),
offered AS (FROM valid ANTI JOIN known USING (src_file, src_pos)),
last_txn_id AS (SELECT coalesce(max(txn_id), 0) + (SELECT count(*) FROM known) FROM salestxn),
{ADDED_SALES}
SELECT * EXCLUDE (src_file, src_pos) FROM added
"""
