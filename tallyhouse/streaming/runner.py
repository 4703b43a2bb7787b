"""Write a stream to a table store with exactly-once semantics across restarts and crashes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import Batch, TableStore


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[Batch, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch and commit its writes together with its batch ID.

    Spark replays a micro-batch if the query stopped before checkpointing its completion; the stored
    batch ID is used to skip batches that were already committed. The checkpoint is kept inside the
    store, so it can never be paired with the wrong tables.

    The query stops once it has processed all available data, unless ``every`` sets a trigger
    interval such as '1 minute'.
    """
    stream_key = f"_streams/{name}"

    def process_and_commit(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.latest().marks.get(stream_key, -1):
            return
        with scratch_scope():
            batch = store.begin()
            process_batch(batch, batch_df)
            batch.mark(stream_key, batch_id)
            batch.commit()

    writer = stream_df.writeStream.foreachBatch(process_and_commit)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.location}/{stream_key}")
