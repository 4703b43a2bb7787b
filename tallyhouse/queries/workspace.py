"""Helpers for opening a query's table store, and defaults for the standard reporting queries."""

from pyspark.sql import SparkSession

from tallyhouse.schemas import Table
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import TableFolder

REPORT_YEAR = 2020
REPORT_PRODUCT = "Dorvexamol"


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    return TableStore(spark, output or new_scratch_path(spark, "store"))


def open_seeded_store(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> TableStore:
    """Open a store and seed any missing ``tables`` by linking them from ``data_dir``."""
    store = open_store(spark, output)
    source = TableFolder(spark, data_dir)
    if missing_tables := [table for table in tables if not store.has(table)]:
        batch = store.begin()
        for table in missing_tables:
            batch.link(table, source.path(table))
        batch.commit()
    return store
