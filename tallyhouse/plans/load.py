"""Load XML files into the normalized tables, as a full refresh or in restartable batches."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.records import judge_records
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.members import read_roster, write_reps
from tallyhouse.plans.normalize import add_files, filter_unlogged
from tallyhouse.sources.drop_folder import (
    ROSTER_FILE,
    SALES_FILE_PATTERN,
    read_drop_folder,
    filter_sales_files,
)
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.xml_records import (
    REP_LAYOUT,
    SALE_LAYOUT,
    RecordLayout,
    RecordScan,
    scan_records,
)

FILES_PER_BATCH = 100_000

_APPENDED_TABLES = (
    schemas.PRODUCTS,
    schemas.CUSTOMERS,
    schemas.SALES,
    schemas.LOAD_LOG,
    schemas.SALE_SOURCES,
    schemas.REJECTED_FILES,
    schemas.REJECTED_RECORDS,
    schemas.WAITING_RECORDS,
    schemas.UNLOADED_FILES,
    schemas.UNLOADED_SALES,
    schemas.MERGED_CUSTOMERS,
)


@dataclass(frozen=True)
class Feed:
    """File naming and record layout configuration for the sales files and the roster."""

    pattern: str = SALES_FILE_PATTERN
    layout: RecordLayout = SALE_LAYOUT
    roster_file: str = ROSTER_FILE
    roster_layout: RecordLayout = REP_LAYOUT


STANDARD_FEED = Feed()


def load_folder(
    spark: SparkSession, drop_folder: str, location: str, feed: Feed = STANDARD_FEED
) -> TableStore:
    """Rebuild the normalized tables at ``location`` from a folder of XML files."""
    store = TableStore(spark, location)
    files = read_drop_folder(spark, drop_folder)
    full_refresh(files, files, store, feed)
    return store


def parse_feed(files: DataFrame, feed: Feed = STANDARD_FEED) -> RecordScan:
    """Parse and validate the sales files for reuse across jobs, preserving each record's raw text.

    The result reads staged tables, so it is only valid within the caller's ``scratch_scope``.
    """
    validate = partial(judge_records, at_risk="true")
    return scan_records(
        filter_sales_files(files, feed.pattern), feed.layout, refine=validate
    )


@scratch_scope()
def full_refresh(
    files: DataFrame,
    roster_files: DataFrame,
    store: TableStore,
    feed: Feed = STANDARD_FEED,
    parsed: RecordScan | None = None,
) -> None:
    """Atomically replace reps, products, customers and sales once they pass their constraints.

    Sales by reps missing from the roster are still loaded, and are listed in ``unknown_rep_sales``.
    Pass ``parsed`` to reuse an existing ``parse_feed`` result for these files.
    """
    batch = store.begin()
    batch.truncate(*_APPENDED_TABLES)
    run_in_parallel(
        store.spark,
        lambda: add_files(
            batch, filter_sales_files(files, feed.pattern), feed.layout, parsed=parsed
        ),
        lambda: write_reps(
            batch, read_roster(roster_files, feed.roster_file, feed.roster_layout)
        ),
    )
    sales = schemas.UNKNOWN_REP_SALES.conform(batch.read(schemas.SALES))
    unknown_rep_sales = lookup(
        sales, batch.read(schemas.REPS).select("rep_id"), "rep_id", "left_anti"
    )
    batch.replace(schemas.UNKNOWN_REP_SALES, unknown_rep_sales)
    batch.commit()


@scratch_scope()
def load_new_files(
    files: DataFrame,
    store: TableStore,
    files_per_batch: int = FILES_PER_BATCH,
    feed: Feed = STANDARD_FEED,
    should_stop: Callable[[], bool] | None = None,
) -> int:
    """Load sales files not yet in the load log, in name order, and return the number of batches.

    Each batch commits independently, so rerunning after a crash resumes the load and gives the same
    result as an uninterrupted run. This also holds if ``should_stop``, which is polled midway
    through each batch, aborts the load with ``LoadStopped``.
    """
    batches = _split_pending_files(
        filter_sales_files(files, feed.pattern), store, int(files_per_batch)
    )
    for batch_files in batches:
        with scratch_scope():
            batch = store.begin()
            add_files(batch, batch_files, feed.layout, should_stop=should_stop)
            batch.commit()
    return len(batches)


def _split_pending_files(
    files: DataFrame, store: TableStore, batch_size: int
) -> list[DataFrame]:
    """Range-partition the unlogged files by name, so each batch reads only its own file contents.

    A folder source can prune by file name. A table source cannot, so its contents are staged once,
    partitioned by batch.
    """
    pending = files.select("src_file").join(
        store.read(schemas.LOAD_LOG), "src_file", "left_anti"
    )
    boundary_files = number_rows(pending, ["src_file"], "place").filter(
        f"(place - 1) % {batch_size} = 0"
    )
    lower_bounds = sorted(row.src_file for row in boundary_files.collect())
    file_name = F.col("src_file")
    if len(lower_bounds) < 2 or "size_bytes" in files.columns:
        upper_filters = [
            *(file_name < bound for bound in lower_bounds[1:]),
            F.lit(True),
        ]
        return [
            files.filter((file_name >= bound) & upper_filter)
            for bound, upper_filter in zip(lower_bounds, upper_filters)
        ]
    batch_index = F.size(
        F.filter(F.lit(lower_bounds[1:]), lambda bound: bound <= file_name)
    )
    partitioned = stage(
        filter_unlogged(store.begin(), files).withColumn("batch", batch_index),
        "pending",
        "batch",
    )
    return [
        partitioned.filter(F.col("batch") == n).drop("batch")
        for n in range(len(lower_bounds))
    ]
