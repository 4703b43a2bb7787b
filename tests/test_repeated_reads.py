"""Tests that jobs avoid rescanning large tables by reusing results or reading smaller tables."""

from unittest.mock import Mock

import pytest
from tallyhouse.operators import constraints, dimensions, facts, feed_audits
from tallyhouse.operators.records import get_accepted_records, judge_records
from tallyhouse.plans import increments, load, members, warehouse
from tallyhouse.queries.workspace import open_seeded_store
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, REP_FACTS, REPS, SALES, TXN_RECORDS
from tallyhouse.sources.scratch import stage
from tests.support import (
    make_xml_document,
    make_files_df,
    make_df,
    get_physical_plan,
    make_record,
    rep_xml,
    rows,
)
from tests.test_warehouse import STORED_SALES, create_source_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def spy_on(monkeypatch, module, name):
    spy = Mock(wraps=getattr(module, name))
    monkeypatch.setattr(module, name, spy)
    return spy


@pytest.fixture
def built(spark, tmp_path):
    source = create_source_tables(spark, tmp_path, STORED_SALES)
    store = open_seeded_store(
        spark, source.location, None, PRODUCTS, CUSTOMERS, REPS, SALES
    )
    warehouse.refresh_facts(store, store)
    return store


@pytest.fixture(scope="module")
def roster(spark):
    updated_roster_xml = make_xml_document(rep_xml("r100", territory="West"))
    return members.read_roster(
        make_files_df(spark, {"pharmaReps.xml": updated_roster_xml})
    )


def test_update_computes_last_keys_and_changed_years_once(
    spark, built, roster, monkeypatch
):
    assert built.latest().last_keys == {
        SALES.name: 2,
        PRODUCTS.name: 1,
        CUSTOMERS.name: 1,
    }
    changed_since_spy = spy_on(monkeypatch, warehouse, "changed_since")
    outdated_years_spy = spy_on(monkeypatch, facts, "outdated_rep_years")
    warehouse.update_warehouse(
        roster, make_df(spark, TXN_RECORDS, [make_record("a", 1)]), built
    )

    assert changed_since_spy.call_count == 1
    assert rows(outdated_years_spy.call_args.args[0], "year") == [(2019,)]
    assert rows(built.read(REP_FACTS), "territory", "total_sold") == [
        ("West", 5),
        ("West", 17),
    ]


def test_update_refreshes_out_of_sync_fact_tables(spark, built, roster):
    increments.load_increment(make_df(spark, TXN_RECORDS, [make_record("a", 1)]), built)
    warehouse.refresh_changed_years(built, built, REP_FACTS)
    warehouse.update_warehouse(roster, make_df(spark, TXN_RECORDS, []), built)

    assert rows(built.read(REP_FACTS), "territory") == [("West",)] * 2
    for table in warehouse.FACT_TABLES:
        assert rows(built.read(table), "year", "total_sold") == [(2019, 5), (2020, 17)]


@pytest.mark.parametrize(("limit", "scans"), [("8k", 1), ("-1", 2)])
def test_missing_country_check_scans_once_when_lookup_is_broadcast(
    spark, configure, limit, scans
):
    records = [make_record("c", n, cust=f"Customer {n}") for n in range(4000)]
    records += [make_record("a", 1, cust="Never", country=None)] * 2
    records += [
        make_record("a", 2, cust="Never", country="", qty="x"),
        make_record("a", 3, cust=None),
    ]
    records += [
        make_record("a", 4, cust="Late", country=""),
        make_record("b", 1, cust="Late"),
    ]
    records += [make_record("a", None, cust="Late")]
    validated_df = stage(judge_records(make_df(spark, TXN_RECORDS, records)), "judged")
    new_customers_df = stage(
        dimensions.find_new_customers(
            get_accepted_records(validated_df), CUSTOMERS.empty(spark)
        ),
        "new",
    )
    configure({BROADCAST_THRESHOLD_KEY: limit})

    flagged_df = dimensions.flag_missing_country(validated_df, new_customers_df)
    assert get_physical_plan(flagged_df).count("FileScan parquet [src_file") == scans
    assert flagged_df.count() == len(records)
    assert rows(flagged_df.filter("reason IS NOT NULL"), "src_pos", "reason") == [
        *[(1, "customer without country")] * 2,
        (2, "unreadable qty"),
        (3, "missing cust"),
        (4, "customer without country"),
    ]


@pytest.mark.parametrize(("far_keys", "searched"), [([], False), ([2**63 - 1], True)])
def test_unknown_key_check_prescans_sales_only_if_dimension_keys_are_sparse(
    spark, configure, monkeypatch, far_keys, searched
):
    keys = [*range(1, 7), *range(8, 5000), 5, None, *far_keys]
    customers_df = stage(make_df(spark, "cust_id BIGINT", zip(keys)), "customers")
    known_keys = [1, 5, 4999, None]
    unknown_keys = [-1, 0, 7, 7, 5000]
    sales_df = stage(
        make_df(spark, "cust_id BIGINT", zip(known_keys + unknown_keys)), "sales"
    )
    configure({BROADCAST_THRESHOLD_KEY: "8k"})
    stage_spy = spy_on(monkeypatch, constraints, "stage")

    flagged_df = constraints.flag_unknown_keys(sales_df, {"cust_id": customers_df})
    scanned_files = {
        path for call in stage_spy.call_args_list for path in call.args[0].inputFiles()
    }
    assert scanned_files.issuperset(sales_df.inputFiles()) == searched
    assert rows(flagged_df.filter("unknown_cust_id"), "cust_id") == [*zip(unknown_keys)]
    assert rows(flagged_df.filter("NOT unknown_cust_id"), "cust_id") == [
        *zip(known_keys)
    ]
