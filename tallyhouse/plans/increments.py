"""Incrementally load batches of staged text records into the normalized tables.

Records are deduplicated by source file and position, so loading a batch is idempotent and a
file's records may arrive across any number of batches.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import dimensions
from tallyhouse.operators.feed_audits import validate_files
from tallyhouse.operators.lookup import lookup, prune_by_keys
from tallyhouse.operators.records import (
    COUNTRY_IS_MISSING,
    get_accepted_records,
    restore_raw_fields,
    deduplicate_records,
    judge_records,
    get_rejected_records,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.normalize import (
    add_records,
    assign_txn_ids,
    filter_unlogged,
    filter_unprocessed_records,
    write_sales,
)
from tallyhouse.schemas import (
    CUSTOMERS,
    PRODUCTS,
    RECORD_KEY,
    REFUSED_FILES,
    REFUSED_RECORDS,
    REJECTED_RECORDS,
    SALES,
    TXN_RECORDS,
)
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import Batch, TableStore


@scratch_scope()
def load_increment(records: DataFrame, store: TableStore) -> DataFrame:
    """Insert new products, customers and sales from ``records``; return the inserted sales."""
    batch = store.begin()
    inserted_sales = add_increment(batch, records)
    batch.commit()
    return inserted_sales


def add_increment(batch: Batch, records: DataFrame) -> DataFrame:
    validated = judge_records(
        _get_new_records(batch, records), at_risk=COUNTRY_IS_MISSING
    )
    validated = stage(validated, "judged-records")
    return add_records(batch, validated, _summarize_files(validated))


@scratch_scope()
def load_accepted_files(records: DataFrame, store: TableStore) -> DataFrame:
    """Load each file in ``records`` on an all-or-nothing basis; return the inserted sales.

    A file is rejected if it has an invalid record or provides no country for a new customer. It
    consumes no surrogate keys and is quarantined in ``refused_files`` and ``refused_records`` until
    it is resubmitted. Loaded files are recorded in ``load_log`` and skipped on later runs.
    """
    batch = store.begin()
    incoming = stage(
        filter_unlogged(batch, deduplicate_records(_select_record_fields(records))),
        "offered-records",
    )
    reason_expr = """concat_ws(', ', concat('invalid records: ', nullif(invalid_count, 0)),
        concat('customers without country: ', nullif(countryless_count, 0))) AS reason"""
    file_results = validate_files(
        incoming, prune_by_keys(batch.read(CUSTOMERS), incoming, "cust")
    )
    file_results = stage(file_results.selectExpr("*", reason_expr), "file-verdicts")
    failed_files = file_results.filter("NOT accepted")
    reasons = failed_files.selectExpr("src_file", "reason AS file_reason")

    def load_accepted() -> DataFrame:
        validated = stage(
            judge_records(lookup(incoming, reasons, "src_file", "left_anti")),
            "accepted",
        )
        return add_records(batch, validated, _summarize_files(validated))

    def quarantine_failed() -> None:
        validated = judge_records(
            lookup(incoming, reasons, "src_file", "inner"), at_risk="true"
        )
        for table, df in {
            REFUSED_FILES: failed_files,
            REFUSED_RECORDS: restore_raw_fields(validated),
        }.items():
            retained = lookup(
                batch.read(table),
                file_results.select("src_file"),
                "src_file",
                "left_anti",
            )
            batch.replace(table, retained.unionByName(table.conform(df)))

    inserted_sales, _ = run_in_parallel(store.spark, load_accepted, quarantine_failed)
    batch.commit()
    return inserted_sales


def plan_increment(records: DataFrame, store: TableStore) -> DataFrame:
    """Dry-run ``load_increment``: return each table's new row count and next surrogate key."""
    batch = store.begin()
    validated = judge_records(_get_new_records(batch, records))
    names = validated.select(*RECORD_KEY, "cust", "prod", "country", "reason")
    valid = get_accepted_records(stage(names, "judged-names"))
    customers = prune_by_keys(batch.read(CUSTOMERS), valid, "cust")
    new_customers = stage(
        dimensions.find_new_customers(valid, customers), "new-customers"
    )
    loadable = get_accepted_records(
        dimensions.flag_missing_country(valid, new_customers)
    )
    inserts = {
        PRODUCTS: dimensions.find_new_products(loadable, batch.read(PRODUCTS)),
        CUSTOMERS: new_customers.filter("country IS NOT NULL"),
        SALES: loadable,
    }
    summaries = [
        df.selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS new_rows",
            f"{batch.last_key(table) + 1}L AS next_key",
        )
        for table, df in inserts.items()
    ]
    return reduce(DataFrame.union, summaries)


def load_known_sales(records: DataFrame, store: TableStore) -> DataFrame:
    """Load sales like ``load_increment``, but without modifying products or customers.

    Sales with an unknown product or customer are quarantined in ``rejected_records``. Returns every
    valid record with its resolved keys; ``txn_id`` is null for quarantined sales. The result reads
    staged tables, so a caller that does not need it should open a ``scratch_scope``.
    """
    batch = store.begin()
    dimension_dfs = batch.read(PRODUCTS), prune_by_keys(
        batch.read(CUSTOMERS), records, "cust"
    )
    keyed = dimensions.with_dimension_keys(
        _get_new_records(batch, records), *dimension_dfs, keys_like=records
    )
    unmatched_reason_expr = """concat_ws(', ', IF(prod_id IS NULL, 'unknown prod', NULL),
                                 IF(cust_id IS NULL, 'unknown cust', NULL))"""
    validated = judge_records(
        keyed, at_risk="prod_id IS NULL OR cust_id IS NULL"
    ).selectExpr(
        "* EXCEPT (reason)",
        "reason IS NULL AS is_valid",
        f"coalesce(reason, nullif({unmatched_reason_expr}, '')) AS reason",
    )
    validated = stage(validated, "judged-records")

    columns = [*RECORD_KEY, *(column for column in SALES.columns if column != "txn_id")]
    sales, _ = run_in_parallel(
        store.spark,
        lambda: assign_txn_ids(
            batch, get_accepted_records(validated).selectExpr(*columns)
        ),
        lambda: batch.append(REJECTED_RECORDS, get_rejected_records(validated)),
    )
    write_sales(batch, numbered=sales, keyed=sales, files=_summarize_files(validated))
    batch.commit()
    unmatched = validated.filter("is_valid AND reason IS NOT NULL").selectExpr(*columns)
    valid_records = sales.unionByName(unmatched, allowMissingColumns=True)
    return valid_records.selectExpr(*RECORD_KEY, *SALES.columns)


def _get_new_records(batch: Batch, records: DataFrame) -> DataFrame:
    return deduplicate_records(
        filter_unprocessed_records(batch, _select_record_fields(records))
    )


def _select_record_fields(records: DataFrame) -> DataFrame:
    return records.select(
        *(name for name in TXN_RECORDS.columns if name != "arrived_at")
    )


def _summarize_files(records: DataFrame) -> DataFrame:
    return records.groupBy("src_file").agg(
        F.expr("'ok' AS status"), F.expr("count(*) AS record_count")
    )
