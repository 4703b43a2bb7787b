"""Streams must end the same however their input is batched and wherever they crash."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse import schemas
from tallyhouse.queries import streams
from tallyhouse.sources.drop_folder import stream_drop_folder
from tallyhouse.sources.store import FOLDERS_PER_MERGE, Batch
from tallyhouse.sources.tables import TableFolder
from tallyhouse.streaming.ingest import ingest_files
from tallyhouse.streaming.live_tables import (
    maintain_leaderboard,
    maintain_new_customers,
)
from tests.support import (
    assert_equals_sql,
    make_xml_document,
    make_record,
    rows,
    make_sale_xml,
    read_stored_rows,
    write_files,
    write_parquet,
    write_tables,
)


def run_with_commit_failure(run, after_commit):
    """Fail just before the store's commit, or just after it but before Spark's own."""
    commit = Batch.commit

    def failing_commit(batch):
        if after_commit:
            commit(batch)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Batch, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run()


@pytest.mark.parametrize(
    "query, table",
    [
        (streams.stream_rep_facts, schemas.TXN_RECORDS),
        (streams.stream_top_reps, schemas.SALES),
        (streams.stream_new_customers, schemas.TXN_RECORDS),
        (streams.stream_drop_repeats, schemas.TXN_RECORDS),
        (streams.stream_feed_health, schemas.TXN_RECORDS),
    ],
)
def test_shuffled_deliveries_with_crashes_equal_one_batch(
    spark, configure, awkward_dir, tmp_path, query, table
):
    configure({"spark.sql.shuffle.partitions": "2"})
    feed = tmp_path / "feed"
    name = f"{table.name}.parquet"
    shutil.copytree(awkward_dir, feed, ignore=shutil.ignore_patterns(name))
    everything = read_stored_rows(awkward_dir, table)

    def run():
        return query(spark, str(feed), str(tmp_path / "store"))

    write_parquet(feed / name / "first.parquet", table, everything[::2])
    run_with_commit_failure(run, after_commit=True)
    write_parquet(feed / name / "second.parquet", table, everything[1::2])
    run_with_commit_failure(run, after_commit=False)
    assert_equals_sql(
        run(), awkward_dir, getattr(streams, f"{query.__name__.upper()}_SQL")
    )


def test_a_micro_batch_writes_what_it_brings_and_not_the_history(
    spark, configure, store, tmp_path
):
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        }
    )
    source = TableFolder(
        spark, write_tables(tmp_path / "feed", {schemas.CUSTOMERS: []})
    )
    history = [make_record(f"old {n}", 1, cust=f"Old {n}") for n in range(10_000)]

    def deliver(*batches):
        for records in batches:
            path = f"{source.path(schemas.TXN_RECORDS)}/{records[0][0]}.parquet"
            write_parquet(path, schemas.TXN_RECORDS, records)
        maintain_new_customers(
            source.stream(schemas.TXN_RECORDS, 1), source, store
        ).awaitTermination()
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("store/*/*/*.parquet")
        )

    small = [[make_record(f"new {n}", 1, cust="Old 0"), history[n]] for n in range(10)]
    written_before = deliver(history)
    assert deliver(*small) - written_before < 100
    assert max(map(len, store.latest().folders.values())) <= FOLDERS_PER_MERGE
    counts = rows(store.read(schemas.NEW_CUSTOMERS), "record_count")
    assert counts == [(1,)] * 9999 + [(11,)]


def test_a_running_leaderboard_follows_each_file_and_a_return_unseats_a_rep(
    spark, store, tmp_path
):
    source = TableFolder(spark, write_tables(tmp_path / "feed", {schemas.REPS: []}))
    inbox = Path(source.path(schemas.SALES))
    inbox.mkdir()
    sales = source.stream(schemas.SALES, files_per_batch=1)
    stream = maintain_leaderboard(sales, source, store, k=1, every="200 milliseconds")
    steps = [(100, 5, 100), (200, 9, 200), (200, -6, 100)]
    try:
        for txn_id, (rep_id, amount, leader) in enumerate(steps, 1):
            sale = (txn_id, 1, 1, rep_id, date(2020, 1, 1), 1, amount)
            write_parquet(tmp_path / "next.parquet", schemas.SALES, [sale])
            (tmp_path / "next.parquet").rename(inbox / f"{txn_id}.parquet")
            while store.latest().version < txn_id:
                stream.processAllAvailable()
            assert rows(store.read(schemas.LEADERBOARD), "rep_id") == [(leader,)]
    finally:
        stream.stop()


def test_a_sale_waits_for_its_country_and_keys_never_change(spark, store, tmp_path):
    folder = str(tmp_path / "drop")

    def run():
        ingest_files(stream_drop_folder(spark, folder), store).awaitTermination()

    countryless = make_sale_xml(cust="Late", prod="Mendax", country=None)
    first = make_xml_document(countryless, make_sale_xml(), make_sale_xml(qty="x"))
    write_files(
        folder, {"pharmaSalesTxn-2.xml": first, "pharmaSalesTxn-3.xml": "<txns>"}
    )
    run_with_commit_failure(run, after_commit=True)
    assert rows(store.read(schemas.WAITING_RECORDS), "cust") == [("Late",)]

    second = make_xml_document(make_sale_xml(cust="Late", country="Eskoria"))
    write_files(folder, {"pharmaSalesTxn-9.xml": second})
    run()
    assert rows(store.read(schemas.SALE_SOURCES)) == [
        (1, "pharmaSalesTxn-2.xml", 2),
        (2, "pharmaSalesTxn-2.xml", 1),
        (3, "pharmaSalesTxn-9.xml", 1),
    ]
    assert rows(store.read(schemas.CUSTOMERS)) == [
        (1, "Acme", "Arvenia"),
        (2, "Late", "Eskoria"),
    ]
    assert rows(store.read(schemas.PRODUCTS)) == [(1, "Zorvex"), (2, "Mendax")]
    assert rows(store.read(schemas.WAITING_RECORDS)) == []
    assert rows(store.read(schemas.LOAD_LOG))[0] == (
        "pharmaSalesTxn-2.xml",
        "ok",
        3,
        2,
        1,
        2,
        20,
    )
    assert rows(store.read(schemas.REJECTED_RECORDS), "reason") == [("unreadable qty",)]
    assert rows(store.read(schemas.REJECTED_FILES), "src_file") == [
        ("pharmaSalesTxn-3.xml",)
    ]
    assert len(list(Path(folder).iterdir())) == 3
