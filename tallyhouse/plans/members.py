"""Maintain the rep, product and customer dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.records import UNRESOLVED_ENTITY, get_accepted_records
from tallyhouse.operators.roster import validate_roster, merge_roster
from tallyhouse.parallel import run_in_parallel
from tallyhouse.schemas import (
    COUNTRYLESS_CUSTOMERS,
    CUSTOMERS,
    PRODUCTS,
    RECORD_KEY,
    REJECTED_REPS,
    REPS,
    Table,
)
from tallyhouse.sources.drop_folder import ROSTER_FILE
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import Batch, TableStore
from tallyhouse.sources.xml_records import (
    REP_LAYOUT,
    RecordLayout,
    RecordScan,
    scan_records,
)


def scan_roster(
    files: DataFrame, file_name: str = ROSTER_FILE, layout: RecordLayout = REP_LAYOUT
) -> RecordScan:
    """Scan the file named exactly ``file_name``; drafts and archived copies are ignored."""
    return scan_records(files.filter(F.col("src_file") == file_name), layout)


def read_roster(
    files: DataFrame, file_name: str = ROSTER_FILE, layout: RecordLayout = REP_LAYOUT
) -> DataFrame:
    """Return the validated roster entries, plus a row with a ``reason`` for any file-level error."""
    scan = scan_roster(files, file_name, layout)
    file_errors = scan.faulty_files.selectExpr(
        "src_file", "concat_ws(': ', status, fault) AS reason"
    )
    entries = scan.entries.drop("tag")
    unresolved = entries.filter("unresolved IS NOT NULL")
    unresolved = unresolved.withColumn(
        "reason", F.concat(F.lit(UNRESOLVED_ENTITY), "unresolved")
    )
    validated = validate_roster(entries.filter("unresolved IS NULL"))
    for rejected in (unresolved, file_errors):
        validated = validated.unionByName(rejected, allowMissingColumns=True)
    return validated.drop("unresolved")


def write_reps(batch: Batch, roster: DataFrame, reps: DataFrame | None = None) -> None:
    """Write ``reps`` (by default, the accepted roster entries) and quarantine rejected entries."""
    run_in_parallel(
        batch.spark,
        lambda: batch.replace(
            REPS, get_accepted_records(roster) if reps is None else reps
        ),
        lambda: batch.replace(REJECTED_REPS, roster.filter("reason IS NOT NULL")),
    )


def replace_reps(roster: DataFrame, store: TableStore) -> None:
    """Overwrite the rep table with a roster from ``read_roster``."""
    batch = store.begin()
    write_reps(batch, roster)
    batch.commit()


def upsert_reps(roster: DataFrame, store: TableStore) -> DataFrame:
    """Upsert a roster from ``read_roster`` into the rep table; return each rep with its ``outcome``."""
    batch = store.begin()
    merged = merge_reps(batch, roster)
    batch.commit()
    return merged


def merge_reps(batch: Batch, roster: DataFrame) -> DataFrame:
    merged = stage(
        merge_roster(batch.read(REPS), get_accepted_records(roster)), "merged-reps"
    )
    write_reps(batch, roster, merged)
    return merged


def append_members(batch: Batch, table: Table, members: DataFrame) -> DataFrame:
    """Append new members, assigning the next surrogate keys in ``src_file``, ``src_pos`` order."""
    keyed = number_rows(
        members, RECORD_KEY, table.serial_key, after=batch.last_key(table)
    )
    return batch.append(table, keyed)


@scratch_scope()
def extend_products(records: DataFrame, store: TableStore) -> int:
    """Insert the new products in ``records``; return the last key assigned before the insert."""
    batch = store.begin()
    last_key = batch.last_key(PRODUCTS)
    append_members(
        batch, PRODUCTS, dimensions.find_new_products(records, batch.read(PRODUCTS))
    )
    batch.commit()
    return last_key


@scratch_scope()
def extend_customers(records: DataFrame, store: TableStore) -> int:
    """Insert the new customers in ``records``; return the last key assigned before the insert.

    Customers with no country in any record are skipped and listed in ``countryless_customers``.
    """
    batch = store.begin()
    last_key = batch.last_key(CUSTOMERS)
    new_customers = stage(
        dimensions.find_new_customers(records, batch.read(CUSTOMERS)), "new-customers"
    )
    run_in_parallel(
        store.spark,
        lambda: append_members(
            batch, CUSTOMERS, new_customers.filter("country IS NOT NULL")
        ),
        lambda: batch.replace(
            COUNTRYLESS_CUSTOMERS, new_customers.filter("country IS NULL")
        ),
    )
    batch.commit()
    return last_key
