"""Streaming queries that process all available input and return the sink table.

When rerun with the same ``output``, each query resumes from its checkpoint and processes only the
files added to its input table since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.dimensions import with_dimension_attributes
from tallyhouse.queries.shared_sql import DETAILED_SALES, TYPED_RECORDS
from tallyhouse.queries.workspace import open_store
from tallyhouse.schemas import (
    CUSTOMERS,
    PRODUCTS,
    RECORD_KEY,
    SALES,
    TXN_FILES,
    TXN_RECORDS,
)
from tallyhouse.sources.tables import TableFolder
from tallyhouse.streaming import ingest, live_tables


def ingest_arriving_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest sales files as they arrive and return each stored sale with its source record key."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    ingest.ingest_files(source.stream(TXN_FILES), store).awaitTermination()
    sales = with_dimension_attributes(
        store.read(SALES), store.read(PRODUCTS), store.read(CUSTOMERS)
    )
    sales_with_lineage = sales.join(store.read(schemas.SALE_SOURCES), "txn_id")
    return sales_with_lineage.selectExpr(*RECORD_KEY, *SALES.columns, "prod", "cust")


def stream_rep_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the rep facts from staged records that may be late or duplicated."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    live_tables.maintain_rep_facts(
        source.stream(TXN_RECORDS), source, store
    ).awaitTermination()
    return store.read(schemas.REP_FACTS)


STREAM_REP_FACTS_SQL = f"""
WITH {TYPED_RECORDS}
SELECT rep_id, first_name, last_name, territory, year(txn_date)::INT AS year,
    'Q' || quarter(txn_date) AS quarter, month(txn_date)::INT AS month, prod AS prod_name,
    sum(amount)::BIGINT AS total_sold
FROM valid LEFT JOIN reps USING (rep_id) GROUP BY ALL
"""


def stream_top_reps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top five reps per month from the sales stream."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    live_tables.maintain_leaderboard(
        source.stream(SALES), source, store
    ).awaitTermination()
    return store.read(schemas.LEADERBOARD)


STREAM_TOP_REPS_SQL = f"""
WITH {DETAILED_SALES}
SELECT year, month,
    row_number() OVER (PARTITION BY year, month ORDER BY sum(amount) DESC, rep_id)::INT AS rank,
    rep_id, first_name, last_name, sum(amount)::BIGINT AS total_sold
FROM sales GROUP BY year, month, rep_id, first_name, last_name QUALIFY rank <= 5
"""


def stream_new_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track customers not yet in the customers table, with their first-seen record and country."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    live_tables.maintain_new_customers(
        source.stream(TXN_RECORDS), source, store
    ).awaitTermination()
    first_day_expr = "CAST(first_at AS DATE) AS first_day"
    return store.read(schemas.NEW_CUSTOMERS).selectExpr(
        "cust", "first_file", "first_pos", first_day_expr, "country", "record_count"
    )


STREAM_NEW_CUSTOMERS_SQL = """
SELECT cust, first(src_file ORDER BY arrived_at, src_file, src_pos) AS first_file,
    first(src_pos ORDER BY arrived_at, src_file, src_pos) AS first_pos,
    min(arrived_at)::DATE AS first_day,
    any_value(nullif(country, '') ORDER BY arrived_at, src_file, src_pos) AS country,
    count(*) AS record_count
FROM (SELECT DISTINCT * FROM txn_records) ANTI JOIN customers USING (cust)
WHERE cust <> '' GROUP BY cust
"""


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the record stream to a landing table, deduplicating redelivered records."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    ingest.land_records(source.stream(TXN_RECORDS), store).awaitTermination()
    return store.read(schemas.LANDED_RECORDS)


STREAM_DROP_REPEATS_SQL = """
SELECT DISTINCT src_file, src_pos, arrived_at::DATE AS arrival_day,
    txn_date, cust, prod, qty, amount, country, rep_id
FROM txn_records
"""


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily counts of files, records, invalid records, unknown reps and late sales."""
    source = TableFolder(spark, data_dir)
    store = open_store(spark, output)
    live_tables.maintain_feed_health(
        source.stream(TXN_RECORDS), source, store
    ).awaitTermination()
    return store.read(schemas.FEED_HEALTH)


STREAM_FEED_HEALTH_SQL = f"""
WITH {TYPED_RECORDS}
SELECT r.arrived_at::DATE AS arrival_day, count(DISTINCT src_file) AS file_count,
    count(*) AS record_count, count(*) - count(v.cust) AS invalid_count,
    count(v.rep_id) FILTER (v.rep_id NOT IN (SELECT rep_id FROM reps)) AS unknown_rep_count,
    count(*) FILTER (r.arrived_at::DATE - v.txn_date > 30) AS late_count
FROM records r LEFT JOIN valid v USING (src_file, src_pos) GROUP BY arrival_day
"""
