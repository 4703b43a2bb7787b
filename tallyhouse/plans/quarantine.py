"""Quarantine invalid records, and reprocess rejected records and files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.records import (
    COUNTRY_IS_MISSING,
    UNRESOLVED_ENTITY,
    get_accepted_records,
    restore_raw_fields,
    deduplicate_records,
    judge_records,
    get_rejected_records,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.normalize import add_records
from tallyhouse.schemas import (
    INVALID_RECORDS,
    LOAD_LOG,
    RECORD_KEY,
    REJECTED_FILES,
    REJECTED_RECORDS,
    TXN_RECORDS,
    VALID_RECORDS,
)
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import TableStore


@scratch_scope()
def split_records(records: DataFrame, store: TableStore) -> None:
    """Deduplicate staged records and split them into ``valid_records`` and ``invalid_records``."""
    batch = store.begin()
    validated = stage(
        judge_records(deduplicate_records(records.drop("arrived_at"))), "judged-records"
    )
    run_in_parallel(
        store.spark,
        lambda: batch.replace(VALID_RECORDS, get_accepted_records(validated)),
        lambda: batch.replace(INVALID_RECORDS, get_rejected_records(validated)),
    )
    batch.commit()


@scratch_scope()
def retry_rejected(
    store: TableStore, corrections: DataFrame | None = None
) -> DataFrame:
    """Reprocess previously rejected records and return the newly loaded sales.

    ``corrections`` replace the rejected records with the same file and position. Corrections that
    match no rejected record are ignored, so they cannot create duplicate sales.
    """
    batch, join_keys = store.begin(), list(RECORD_KEY)
    fields = REJECTED_RECORDS.columns[:-1]
    unresolved_expr = (
        f"nullif(regexp_extract(reason, '{UNRESOLVED_ENTITY}(.*)'), '') AS unresolved"
    )
    pending = batch.read(REJECTED_RECORDS).selectExpr(*fields, unresolved_expr)
    if corrections is not None:
        unique_corrections = corrections.select(*fields).dropDuplicates(join_keys)
        unchanged = pending.join(unique_corrections, join_keys, "left_anti")
        corrected = unique_corrections.join(pending, join_keys, "left_semi")
        pending = unchanged.unionByName(corrected, allowMissingColumns=True)
    validated = stage(
        judge_records(pending, at_risk=COUNTRY_IS_MISSING), "judged-records"
    )
    batch.truncate(REJECTED_RECORDS)
    new_sales = add_records(batch, validated, files=None)
    batch.commit()
    return new_sales


def get_latest_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each record, ignoring any later invalid ones."""
    valid = restore_raw_fields(
        get_accepted_records(judge_records(corrections, at_risk="true"))
    )
    fields = ", ".join(name for name in TXN_RECORDS.columns if name not in RECORD_KEY)
    latest = F.expr(
        f"max_by(struct({fields}), struct(arrived_at, correction_id)) AS latest"
    )
    return valid.groupBy(*RECORD_KEY).agg(latest).select(*RECORD_KEY, "latest.*")


def requeue_malformed_files(store: TableStore) -> None:
    """Remove malformed files from the load log so that the next batch load retries them."""
    batch = store.begin()
    for table in (LOAD_LOG, REJECTED_FILES):
        batch.replace(table, batch.read(table).filter("status <> 'malformed'"))
    batch.commit()
