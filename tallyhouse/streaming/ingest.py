"""Ingest incoming files and possibly redelivered records into stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.ledger import register_and_deduplicate
from tallyhouse.plans.load import STANDARD_FEED, Feed
from tallyhouse.plans.normalize import add_files, filter_unlogged
from tallyhouse.schemas import LANDED_RECORDS, Table
from tallyhouse.sources.drop_folder import (
    STREAMED_FOLDER,
    filter_sales_files,
    with_hidden_and_empty_files,
)
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import Batch, TableStore
from tallyhouse.streaming.runner import start_stream

ARRIVAL_DAY = "CAST(arrived_at AS DATE) AS arrival_day"
_EMPTY_FILES_TABLE = Table(
    "no_files", "src_file STRING, size_bytes BIGINT, file_text BINARY, uri STRING"
)


def ingest_files(
    files_df: DataFrame,
    store: TableStore,
    feed: Feed = STANDARD_FEED,
    every: str | None = None,
) -> StreamingQuery:
    """Load each incoming sales file exactly once into products, customers and sales.

    Surrogate keys are assigned in arrival order. A sale whose customer has no country yet is
    deferred until a later file provides one. Files already logged by a batch load are skipped.

    If ``files_df`` streams from a folder, the hidden and empty files that Spark ignores are also
    loaded: at stream startup, and then with each micro-batch.
    """
    folder = files_df.schema["src_file"].metadata.get(STREAMED_FOLDER)

    def include_ignored_files(batch_df: DataFrame) -> DataFrame:
        return (
            filter_sales_files(
                with_hidden_and_empty_files(batch_df, folder), feed.pattern
            )
            if folder
            else batch_df
        )

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        add_files(
            batch, include_ignored_files(batch_df), feed.layout, wait_for_country=True
        )

    with scratch_scope():
        batch = store.begin()
        empty_df = _EMPTY_FILES_TABLE.empty(store.spark)
        if (
            folder
            and not filter_unlogged(batch, include_ignored_files(empty_df)).isEmpty()
        ):
            process_batch(batch, empty_df)
            batch.commit()
    return start_stream(
        filter_sales_files(files_df, feed.pattern),
        store,
        "ingest",
        process_batch,
        every,
    )


def land_records(
    records_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append each staged record to ``landed_records`` exactly once, including invalid records."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        new_records_df = register_and_deduplicate(batch, LANDED_RECORDS, batch_df)
        batch.append(LANDED_RECORDS, new_records_df.selectExpr("*", ARRIVAL_DAY))

    return start_stream(records_df, store, "landing", process_batch, every)
