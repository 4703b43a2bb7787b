"""Tests for incremental loads, idempotent reruns and recovery from interrupted loads."""

import random

import pytest

from tallyhouse import schemas
from tallyhouse.operators.dimensions import with_dimension_keys
from tallyhouse.plans import increments, load, members, quarantine
from tallyhouse.plans.normalize import LoadStopped
from tallyhouse.schemas import CUSTOMERS, LOAD_LOG, PRODUCTS, REPS, SALES, TXN_RECORDS
from tallyhouse.sources.store import TableStore
from tests.support import (
    make_xml_document,
    make_files_df,
    make_df,
    make_record,
    rep_xml,
    rows,
    make_sale_xml,
    read_stored_rows,
)


def read_store_contents(store):
    tables = (PRODUCTS, CUSTOMERS, SALES, LOAD_LOG, schemas.REJECTED_RECORDS)
    return [rows(store.read(table)) for table in tables]


def test_incremental_load_preserves_existing_rows_and_skips_loaded_files(spark, store):
    first = [make_record("b", 1), make_record("b", 2, cust="Late", country=None)]
    second = [
        make_record("a", 1, cust="Late", prod="Mendax"),
        make_record("a", 2, country="Elsewhere"),
    ]
    increments.load_increment(make_df(spark, TXN_RECORDS, first), store)
    inserted_df = increments.load_increment(
        make_df(spark, TXN_RECORDS, first + second), store
    )

    assert rows(inserted_df, "txn_id", "prod_id", "cust_id") == [(2, 2, 2), (3, 1, 1)]
    assert rows(store.read(CUSTOMERS)) == [
        (1, "Acme", "Arvenia"),
        (2, "Late", "Arvenia"),
    ]
    assert rows(store.read(schemas.SALE_SOURCES)) == [
        (1, "b", 1),
        (2, "a", 1),
        (3, "a", 2),
    ]

    before = read_store_contents(store)
    assert (
        rows(
            increments.load_increment(
                make_df(spark, TXN_RECORDS, first + second), store
            )
        )
        == []
    )
    assert read_store_contents(store) == before


def test_retry_loads_corrected_quarantined_records_exactly_once(spark, store):
    records = [
        make_record("a", 1),
        make_record("a", 2, amount="$5"),
        make_record("a", 3, cust="Late", country=""),
    ]
    records += [make_record("a", 4, qty="n/a"), make_record("b", 1, cust="Late")]
    increments.load_increment(make_df(spark, TXN_RECORDS, records), store)

    corrected_df = make_df(
        spark,
        TXN_RECORDS,
        [make_record("a", 1, amount="6"), make_record("a", 2, amount="5")],
    )
    assert rows(quarantine.retry_rejected(store, corrected_df), "txn_id", "amount") == [
        (3, 5),
        (4, 10),
    ]
    assert rows(store.read(schemas.REJECTED_RECORDS), "src_pos", "qty") == [(4, "n/a")]
    assert rows(store.read(schemas.SALE_SOURCES))[2:] == [(3, "a", 2), (4, "a", 3)]
    assert rows(store.read(LOAD_LOG)) == [
        ("a", "ok", 4, 3, 1, 4, 25),
        ("b", "ok", 1, 1, 2, 2, 10),
    ]


def test_files_split_across_batches_have_no_lost_or_duplicate_records(
    spark, sample_dir, store
):
    records = read_stored_rows(sample_dir, TXN_RECORDS)
    start, end = sorted(random.Random(1).sample(range(len(records)), 2))
    for batch in (
        records[:start],
        records[end:],
        records[start:end:2],
        records[start:end],
    ):
        increments.load_increment(make_df(spark, TXN_RECORDS, batch), store)

    loaded = rows(store.read(schemas.SALE_SOURCES), *schemas.RECORD_KEY)
    rejected = rows(store.read(schemas.REJECTED_RECORDS), *schemas.RECORD_KEY)
    assert sorted(loaded + rejected) == sorted({record[:2] for record in records})
    file_names, record_counts, loaded_counts = zip(
        *rows(store.read(LOAD_LOG), "src_file", "record_count", "loaded_count")
    )
    assert len(file_names) == len(set(file_names))
    assert (sum(record_counts), sum(loaded_counts)) == (
        len(loaded + rejected),
        len(loaded),
    )
    assert (
        rows(increments.load_known_sales(make_df(spark, TXN_RECORDS, records), store))
        == []
    )


def test_rejected_file_loads_once_valid_and_loaded_file_is_skipped(spark, store):
    valid = [make_record("b", 1, cust="New")]
    invalid = [make_record("a", 1, prod="Mendax"), make_record("a", 2, qty="x")]
    missing_country = [make_record("c", 1, cust="New", country=None)]
    increments.load_accepted_files(
        make_df(spark, TXN_RECORDS, valid + invalid + missing_country), store
    )
    assert rows(store.read(PRODUCTS)) == [(1, "Zorvex")]
    assert rows(
        store.read(schemas.REFUSED_RECORDS), "qty", "reason", "file_reason"
    ) == [
        ("1", None, "customers without country: 1"),
        ("1", None, "invalid records: 1"),
        ("x", "unreadable qty", "invalid records: 1"),
    ]

    increments.load_accepted_files(
        make_df(spark, TXN_RECORDS, valid + missing_country), store
    )
    assert rows(store.read(schemas.SALE_SOURCES)) == [(1, "b", 1), (2, "c", 1)]
    assert rows(store.read(schemas.REFUSED_FILES)) == [("a", 2, "invalid records: 1")]


def test_dry_run_reports_row_counts_without_committing(spark, store):
    increments.load_increment(make_df(spark, TXN_RECORDS, [make_record("a", 1)]), store)
    incoming = [
        make_record("a", 1),
        make_record("a", 2, cust="New"),
        *[make_record("b", 1, prod="Mendax")] * 2,
    ]
    incoming += [
        make_record("b", 2, prod="Junk", qty="x"),
        make_record("b", 3, cust="Nowhere", country=None),
    ]
    plan_df = increments.plan_increment(make_df(spark, TXN_RECORDS, incoming), store)
    assert rows(plan_df) == [
        ("customers", 1, 2),
        ("products", 1, 2),
        ("salestxn", 2, 2),
    ]
    assert store.latest().version == 1


def test_small_batch_resolves_customer_keys_against_large_dimension(
    spark, configure, store
):
    customers_df = spark.range(1, 5001).selectExpr("id", "md5(string(id))", "'Arvenia'")
    customers_df = store.replace(CUSTOMERS, customers_df.toDF(*CUSTOMERS.columns))
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    existing_name = customers_df.filter("cust_id = 77").first().cust
    max_bigint = str(2**63 - 1)
    records = [
        make_record("a", 1, amount=max_bigint),
        make_record("a", 2, cust=existing_name, country=None, amount=max_bigint),
    ]

    inserted_df = increments.load_increment(make_df(spark, TXN_RECORDS, records), store)
    assert rows(inserted_df, "txn_id", "cust_id") == [(1, 5001), (2, 77)]
    assert rows(store.read(LOAD_LOG)) == [("a", "ok", 2, 2, 1, 2, None)]


def test_interrupted_load_exposes_only_committed_batches_and_resumes(spark, store):
    files_df = make_files_df(
        spark,
        {
            "pharmaSalesTxn-1.xml": make_xml_document(make_sale_xml()),
            "pharmaSalesTxn-2.xml": make_xml_document(
                make_sale_xml(prod="Mendax", country=None)
            ),
        },
    )
    with pytest.raises(LoadStopped):
        load.load_new_files(files_df, store, 1, should_stop=lambda: store.has(LOAD_LOG))
    assert any("/products/" in folder for folder in store.unused_folders())
    assert rows(store.read(PRODUCTS)) == [(1, "Zorvex")]

    reopened_store = TableStore(spark, store.location)
    assert load.load_new_files(files_df, reopened_store, 1) == 1
    assert rows(store.read(SALES), "txn_id", "prod_id", "cust_id") == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert load.load_new_files(files_df, reopened_store, 1) == 0


def test_truncated_file_loads_after_requeue_and_complete_redelivery(spark, store):
    name = "pharmaSalesTxn-1.xml"
    text = make_xml_document(make_sale_xml())
    load.load_new_files(make_files_df(spark, {name: text[:-3]}), store)
    quarantine.requeue_malformed_files(store)
    load.load_new_files(make_files_df(spark, {name: text}), store)
    assert rows(store.read(LOAD_LOG)) == [(name, "ok", 1, 1, 1, 1, 10)]
    assert rows(store.read(schemas.REJECTED_FILES)) == []


def test_dimension_load_is_idempotent_and_unmatched_sales_are_rejected(spark, store):
    records_df = make_df(
        spark,
        TXN_RECORDS,
        [make_record("a", 1), make_record("a", 2, cust="Nowhere", country="")],
    )
    for _ in range(2):
        members.extend_products(records_df, store)
        members.extend_customers(records_df, store)
    assert rows(store.read(PRODUCTS)) == [(1, "Zorvex")]
    assert rows(store.read(CUSTOMERS)) == [(1, "Acme", "Arvenia")]
    assert rows(store.read(schemas.COUNTRYLESS_CUSTOMERS)) == [("Nowhere", "a", 2)]

    batch = [
        make_record("b", 1, cust="acme", prod="New"),
        make_record("b", 2, qty="x"),
        make_record("b", 3),
    ]
    increments.load_known_sales(make_df(spark, TXN_RECORDS, batch), store)
    assert rows(store.read(schemas.SALE_SOURCES)) == [(1, "b", 3)]
    assert rows(store.read(schemas.REJECTED_RECORDS), "src_pos", "qty", "reason") == [
        (1, "1", "unknown prod, unknown cust"),
        (2, "x", "unreadable qty"),
    ]


def test_duplicate_dimension_name_does_not_duplicate_sales(spark):
    products_df = make_df(spark, PRODUCTS, [(5, "Zorvex"), (3, "Zorvex")])
    keyed_df = with_dimension_keys(
        make_df(spark, TXN_RECORDS, [make_record("a", 1)]),
        products_df,
        CUSTOMERS.empty(spark),
    )
    assert rows(keyed_df, "prod_id", "cust_id") == [(3, None)]


def test_split_records_deduplicates_and_quarantines_invalid_records(spark, store):
    records = [make_record("a", 1), make_record("a", 2, cust="", rep_id="r1")] * 2
    quarantine.split_records(make_df(spark, TXN_RECORDS, records), store)
    assert rows(store.read(schemas.VALID_RECORDS), "src_pos") == [(1,)]
    assert rows(store.read(schemas.INVALID_RECORDS), "src_pos", "reason") == [
        (2, "missing cust, unreadable rep_id")
    ]


def test_roster_upsert_is_idempotent_and_stores_rejected_entries(spark, store):
    entries = [
        rep_xml("r1", first=""),
        rep_xml("r1"),
        rep_xml("r01", "Twin"),
        rep_xml("R2"),
    ]
    roster = members.read_roster(
        make_files_df(spark, {"pharmaReps.xml": make_xml_document(*entries)})
    )
    assert rows(members.upsert_reps(roster, store), "outcome") == [("inserted",)]
    assert rows(members.upsert_reps(roster, store), "outcome") == [("unchanged",)]
    assert rows(store.read(REPS)) == [(1, "Ada", "North", "East")]
    assert rows(store.read(schemas.REJECTED_REPS), "src_pos", "reason") == [
        (1, "incomplete"),
        (3, "repeated key"),
        (4, "bad key"),
    ]


def test_malformed_roster_loads_no_reps_and_is_reported(spark, store):
    roster = members.read_roster(
        make_files_df(spark, {"pharmaReps.xml": "<reps>" + rep_xml("r1")})
    )
    members.replace_reps(roster, store)
    assert rows(store.read(REPS)) == []
    [(reason,)] = rows(store.read(schemas.REJECTED_REPS), "reason")
    assert reason.startswith("malformed")
