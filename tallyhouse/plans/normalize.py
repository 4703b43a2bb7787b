"""Normalization steps shared by all loads: write dimension rows, keys and sales in one batch.

Surrogate keys are assigned in order of first appearance, by file name and then position, and never
change. Every record ends up either in ``salestxn``, with lineage in ``sale_sources``, or in
``rejected_records`` with a reason. Every file is recorded in ``load_log``, with cumulative load
statistics. These tables prevent a file or a record from being loaded twice.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators import dimensions
from tallyhouse.operators.lookup import lookup, prune_by_keys
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.records import (
    COUNTRY_IS_MISSING,
    get_accepted_records,
    judge_records,
    get_rejected_records,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.members import append_members
from tallyhouse.schemas import CUSTOMERS, LOAD_LOG, PRODUCTS, RECORD_KEY, SALES
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Batch
from tallyhouse.sources.xml_records import (
    IS_FAULTY_FILE,
    RecordLayout,
    RecordScan,
    scan_records,
)

_RECORD_OUTCOME_TABLES = (
    schemas.SALE_SOURCES,
    schemas.REJECTED_RECORDS,
    schemas.WAITING_RECORDS,
    schemas.UNLOADED_SALES,
)


class LoadStopped(Exception):
    """Raised when a load is stopped on request. The in-progress batch is not committed."""


def filter_unlogged(batch: Batch, df: DataFrame) -> DataFrame:
    """Return the files or records whose ``src_file`` is not in the load log."""
    logged_files = prune_by_keys(
        batch.read(LOAD_LOG).select("src_file"), df, "src_file"
    )
    return lookup(df, logged_files, "src_file", "left_anti")


def filter_unprocessed_records(batch: Batch, records: DataFrame) -> DataFrame:
    """Return the records no load has processed yet, including those of partially loaded files."""
    if not batch.store.has(LOAD_LOG):
        return records
    file_names = stage(records.select("src_file").distinct(), "batch-files")
    logged_files = prune_by_keys(
        batch.read(LOAD_LOG).select("src_file"), file_names, "src_file"
    )
    started_files = stage(
        file_names.join(logged_files, "src_file", "left_semi"), "begun-files"
    )
    if started_files.isEmpty():
        return records
    processed_keys = (
        prune_by_keys(batch.read(t).select(*RECORD_KEY), started_files, "src_file")
        for t in _RECORD_OUTCOME_TABLES
    )
    return records.join(
        reduce(DataFrame.union, processed_keys), list(RECORD_KEY), "left_anti"
    )


def add_files(
    batch: Batch,
    files: DataFrame,
    layout: RecordLayout,
    wait_for_country: bool = False,
    should_stop: Callable[[], bool] | None = None,
    parsed: RecordScan | None = None,
) -> None:
    """Parse the unlogged files once, quarantine the faulty ones and add the records to ``batch``.

    Pass an already validated scan as ``parsed`` to avoid reading the files again.
    """
    if parsed:
        scan = RecordScan(filter_unlogged(batch, parsed.rows))
    else:
        validate = partial(judge_records, at_risk=COUNTRY_IS_MISSING)
        scan = scan_records(filter_unlogged(batch, files), layout, refine=validate)
    # File summaries are stored with the records; stage them to avoid a full scan on each use.
    summaries = stage(scan.files, "file-summaries")
    run_in_parallel(
        batch.spark,
        lambda: add_records(
            batch, scan.records, summaries, wait_for_country, should_stop
        ),
        lambda: batch.append(schemas.REJECTED_FILES, summaries.filter(IS_FAULTY_FILE)),
    )


def add_records(
    batch: Batch,
    validated: DataFrame,
    files: DataFrame | None,
    wait_for_country: bool = False,
    should_stop: Callable[[], bool] | None = None,
) -> DataFrame:
    """Load staged, validated records into products, customers and sales; return the new sales.

    A sale cannot be loaded until its customer has a country. Such a record is rejected or, with
    ``wait_for_country``, deferred to ``waiting_records`` until a later batch supplies the country.
    ``should_stop`` is checked after writing the new dimension rows and before writing the sales.
    """
    valid = get_accepted_records(validated)
    if wait_for_country:
        released = _get_released_records(batch, valid)
        valid = valid.unionByName(released, allowMissingColumns=True)
    customers = prune_by_keys(batch.read(CUSTOMERS), valid, "cust")
    candidate_customers = stage(
        dimensions.find_new_customers(valid, customers), "new-customers"
    )
    candidate_records = valid if wait_for_country else validated
    flagged = dimensions.flag_missing_country(
        candidate_records, candidate_customers, any_file=wait_for_country
    )
    loadable = schemas.VALID_RECORDS.conform(get_accepted_records(flagged)).drop(
        "country"
    )

    def quarantine_records() -> None:
        if wait_for_country:
            deferred = schemas.WAITING_RECORDS.conform(
                flagged.filter("reason IS NOT NULL")
            )
            batch.append(schemas.WAITING_RECORDS, deferred.unionByName(released))
            batch.append(schemas.REJECTED_RECORDS, get_rejected_records(validated))
        else:
            batch.append(schemas.REJECTED_RECORDS, get_rejected_records(flagged))

    new_products = dimensions.find_new_products(loadable, batch.read(PRODUCTS))
    sales, new_customers, *_ = run_in_parallel(
        batch.spark,
        lambda: assign_txn_ids(batch, loadable),
        lambda: append_members(
            batch, CUSTOMERS, candidate_customers.filter("country IS NOT NULL")
        ),
        lambda: append_members(batch, PRODUCTS, new_products),
        quarantine_records,
    )
    if should_stop and should_stop():
        raise LoadStopped
    keyed = dimensions.with_dimension_keys(
        sales, batch.read(PRODUCTS), customers.union(new_customers)
    )
    return write_sales(batch, sales, keyed, files)


def _get_released_records(batch: Batch, valid: DataFrame) -> DataFrame:
    """Return the waiting records whose customer has a country in ``valid``."""
    waiting = batch.read(schemas.WAITING_RECORDS)
    if not batch.store.has(schemas.WAITING_RECORDS):
        return waiting
    resolved_customers = (
        valid.filter(f"NOT {COUNTRY_IS_MISSING}").select("cust").distinct()
    )
    return stage(
        lookup(
            prune_by_keys(waiting, resolved_customers, "cust"),
            resolved_customers,
            "cust",
            "left_semi",
        ),
        "released",
    )


def assign_txn_ids(batch: Batch, records: DataFrame) -> DataFrame:
    return number_rows(records, RECORD_KEY, "txn_id", after=batch.last_key(SALES))


def write_sales(
    batch: Batch, numbered: DataFrame, keyed: DataFrame, files: DataFrame | None
) -> DataFrame:
    """Append the sales and their lineage, and log ``files`` with this batch's load statistics.

    ``keyed`` is ``numbered`` with product and customer keys; only the sales need those joins.
    """
    files = files or LOAD_LOG.empty(batch.spark).select(
        "src_file", "status", "record_count"
    )
    dfs_by_table = {SALES: keyed, schemas.SALE_SOURCES: numbered}
    dfs_by_table[LOAD_LOG] = _build_log_entries(files, numbered)
    return run_in_parallel(
        batch.spark, *(partial(batch.append, *item) for item in dfs_by_table.items())
    )[0]


def _build_log_entries(files: DataFrame, sales: DataFrame) -> DataFrame:
    """Build per-file log entries. On 64-bit overflow, the total is null and the load continues."""
    file_stats = sales.groupBy("src_file").agg(
        F.expr("count(*) AS loaded_count"),
        F.expr("min(txn_id) AS first_txn_id"),
        F.expr("max(txn_id) AS last_txn_id"),
        F.expr("try_sum(amount) AS total_sold"),
    )
    entries = files.join(file_stats, "src_file", "full").fillna({"loaded_count": 0})
    return entries.withColumn(
        "total_sold", F.expr("IF(loaded_count = 0, 0, total_sold)")
    )
