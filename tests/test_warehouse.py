from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.operators import reports, sales_audits, trends
from tallyhouse.plans import load, members, warehouse
from tallyhouse.queries.workspace import open_seeded_store
from tallyhouse.schemas import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REPS,
    SALES,
)
from tallyhouse.sources.store import Batch, TableStore
from tallyhouse.sources.tables import TableFolder
from tests.support import (
    make_xml_document,
    make_files_df,
    make_df,
    make_record,
    rep_xml,
    rows,
    make_sale_xml,
    write_tables,
)

STORED_SALES = [
    (1, 1, 1, 100, date(2019, 1, 9), 1, 5),
    (2, 1, 1, 100, date(2020, 1, 9), 1, 7),
]
SALE_WITH_UNKNOWN_KEYS = (3, 8, 8, 800, date(2020, 6, 1), 1, 11)


def create_source_tables(spark, folder, sales):
    dimensions = {
        PRODUCTS: [(1, "Zorvex")],
        CUSTOMERS: [(1, "Acme", "Arvenia")],
        REPS: [(100, "Ada", "North", "East")],
    }
    return TableFolder(spark, write_tables(folder, {SALES: sales, **dimensions}))


@pytest.fixture
def source(spark, tmp_path):
    return create_source_tables(spark, tmp_path / "before", STORED_SALES)


@pytest.fixture
def later_source(spark, tmp_path):
    return create_source_tables(
        spark, tmp_path / "after", [*STORED_SALES, SALE_WITH_UNKNOWN_KEYS]
    )


def get_partition_files(store, table, year):
    return {path for path in store.read(table).inputFiles() if f"/year={year}/" in path}


def test_stale_facts_fail_reconciliation_until_partition_is_refreshed(
    source, later_source, store
):
    for table in warehouse.FACT_TABLES:
        assert warehouse.refresh_changed_years(source, store, table) == [2019, 2020]
    with pytest.raises(warehouse.ReconciliationError, match="2020-06"):
        warehouse.reconcile(later_source, store)

    original_files = get_partition_files(store, PRODUCT_FACTS, 2019)
    for table in warehouse.FACT_TABLES:
        assert warehouse.refresh_changed_years(later_source, store, table) == [2020]
        assert warehouse.refresh_changed_years(later_source, store, table) == []
    assert (
        original_files
        and get_partition_files(store, PRODUCT_FACTS, 2019) == original_files
    )
    assert rows(warehouse.reconcile(later_source, store))[-1] == (
        2020,
        6,
        *[1, 11] * 3,
        11,
        11,
        11,
    )


def test_merge_is_idempotent(spark, source, store):
    warehouse.refresh_facts(source, store, [REP_FACTS])
    original_files = get_partition_files(store, REP_FACTS, 2019)
    late_records = [
        make_record("a", 1),
        make_record("a", 2, prod="Mendax"),
        make_record("a", 3, amount="n/a"),
    ]
    batch_df = make_df(spark, schemas.TXN_RECORDS, late_records)

    changes_df = warehouse.merge_rep_facts(batch_df, source.read(REPS), store)
    assert rows(changes_df, "total_sold", "outcome") == [
        (10, "inserted"),
        (17, "updated"),
    ]
    assert rows(warehouse.merge_rep_facts(batch_df, source.read(REPS), store)) == []
    assert rows(store.read(REP_FACTS), "total_sold") == [(5,), (10,), (17,)]
    assert rows(store.read(schemas.UNMERGED_RECORDS), "src_pos") == [(3,)]
    assert get_partition_files(store, REP_FACTS, 2019) == original_files


@pytest.mark.parametrize("partly", [False, True])
def test_merge_can_be_reapplied_after_refresh_overwrites_it(
    spark, source, store, partly
):
    late_df = make_df(
        spark, schemas.TXN_RECORDS, [make_record("a", 1), make_record("a", 2, qty="x")]
    )
    for _ in range(2):
        if partly:
            warehouse.refresh_changed_years(source, store, REP_FACTS)
        else:
            warehouse.refresh_facts(source, store, [REP_FACTS])
        warehouse.merge_rep_facts(late_df, source.read(REPS), store)
        assert rows(store.read(REP_FACTS), "total_sold") == [(5,), (17,)]
    assert rows(store.read(schemas.UNMERGED_RECORDS), "src_pos") == [(2,)]


def test_incremental_refresh_after_full_refresh_detects_changed_rows(
    spark, source, store, tmp_path
):
    warehouse.refresh_facts(source, store, [PRODUCT_FACTS])
    assert warehouse.refresh_changed_years(source, store, PRODUCT_FACTS) == []
    reloaded_source = create_source_tables(
        spark, tmp_path / "again", [(1, 1, 1, 100, date(2021, 1, 9), 1, 3)]
    )
    assert warehouse.refresh_changed_years(reloaded_source, store, PRODUCT_FACTS) == [
        2021
    ]
    assert rows(store.read(PRODUCT_FACTS), "year", "total_sold") == [(2021, 3)]


def test_facts_reflect_full_reload_and_merge_skips_loaded_records(
    spark, store, tmp_path
):
    target = TableStore(spark, str(tmp_path / "facts"))
    name = "pharmaSalesTxn-1.xml"
    for year in 2019, 2020:
        files_df = make_files_df(
            spark, {name: make_xml_document(make_sale_xml(txn_date=f"1/1/{year}"))}
        )
        load.full_refresh(files_df, files_df, store)
        assert warehouse.refresh_changed_years(store, target, REP_FACTS) == [year]
    staged_df = make_df(
        spark,
        schemas.TXN_RECORDS,
        [make_record(name, 1), make_record(name, 2, amount="1")],
    )
    warehouse.merge_rep_facts(staged_df, store.read(REPS), target)
    assert rows(target.read(REP_FACTS), "year", "total_sold") == [(2020, 11)]


def test_interrupted_or_repeated_update_counts_each_sale_exactly_once(
    spark, tmp_path, monkeypatch
):
    orphan_sale = (3, 2, 1, 100, date(2018, 1, 9), 1, 2)
    source = create_source_tables(
        spark, tmp_path / "tables", [*STORED_SALES, orphan_sale]
    )
    store = open_seeded_store(
        spark, source.location, None, PRODUCTS, CUSTOMERS, REPS, SALES
    )
    warehouse.refresh_facts(store, store)
    original_files = get_partition_files(store, PRODUCT_FACTS, 2019)
    updated_roster_xml = make_xml_document(rep_xml("r100", territory="West"))
    roster = members.read_roster(
        make_files_df(spark, {"pharmaReps.xml": updated_roster_xml})
    )
    staged_df = make_df(
        spark, schemas.TXN_RECORDS, [make_record("a", 1, prod="Mendax")]
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Batch, "commit", lambda batch: 1 / 0)
        warehouse.update_warehouse(roster, staged_df, store)
    for _ in range(2):
        warehouse.update_warehouse(roster, staged_df, store)
        assert rows(
            store.read(REP_FACTS), "year", "prod_name", "territory", "total_sold"
        ) == [
            (2018, "Mendax", "West", 2),
            (2019, "Zorvex", "West", 5),
            (2020, "Mendax", "West", 10),
            (2020, "Zorvex", "West", 7),
        ]
    assert get_partition_files(store, PRODUCT_FACTS, 2019) == original_files


def test_territory_change_does_not_split_rep_totals_and_can_be_backfilled(
    spark, source, store
):
    warehouse.refresh_facts(source, store, [REP_FACTS])
    updated_reps_df = make_df(spark, REPS, [(100, "Ada", "North", "West")])
    late_df = make_df(spark, schemas.TXN_RECORDS, [make_record("a", 1, prod="Mendax")])
    warehouse.merge_rep_facts(late_df, updated_reps_df, store)
    ranking_df = reports.top_reps_per_year(store.read(REP_FACTS))
    assert rows(ranking_df, "territory", "total_sold") == [("East", 5), ("West", 17)]

    assert warehouse.relabel_rep_facts(updated_reps_df, store) == [2019]
    assert rows(store.read(REP_FACTS), "territory") == [("West",)] * 3


def test_star_schema_has_one_dimension_row_per_foreign_key(later_source, store):
    warehouse.build_star_schema(later_source, store)
    assert rows(store.read(schemas.SALES_FACTS))[-1] == (202006, 8, 800, 0, 1, 1, 11)
    assert rows(store.read(schemas.MONTH_DIM))[-1] == (202006, 2020, "Q2", 6)
    assert rows(store.read(schemas.PRODUCT_DIM)) == [(1, "Zorvex"), (8, None)]
    assert rows(store.read(schemas.REGION_DIM)) == [(0, None), (1, "Arvenia")]
    assert rows(store.read(schemas.REP_DIM), "rep_id", "territory") == [
        (100, "East"),
        (800, None),
    ]


def test_best_product_breaks_ties_by_bytewise_name_order_with_nulls_last(spark):
    tied_rows = [(2020, name, 5) for name in (None, "a", "Z", "É")]
    facts_df = make_df(
        spark, "year INT, prod_name STRING, total_sold BIGINT", tied_rows
    )
    assert rows(reports.best_product(facts_df, 2020), "prod_name") == [("Z",)]
    assert rows(reports.best_product(facts_df, 2021)) == []


def test_monthly_summary_breaks_ties_by_earliest_month(spark):
    monthly_totals = [(2020, 2, 9), (2020, 5, 9), (2020, 7, -1), (2020, 8, -1)]
    facts_df = make_df(spark, "year INT, month INT, total_sold BIGINT", monthly_totals)
    assert rows(reports.monthly_summary(facts_df)) == [(2020, 2, 9, 7, -1, 4.0)]


def test_finds_returns_exceeding_cumulative_purchases(spark):
    quantities = [(1, -1), (2, 4), (3, -3), (4, -2), (4, 1), (5, 0)]
    sales_df = make_df(
        spark,
        SALES,
        [(0, 7, 1, 100, date(2020, 1, day), qty, 0) for day, qty in quantities],
    )
    assert rows(sales_audits.find_excess_returns(sales_df)) == [
        (1, 7, date(2020, 1, 1), 1, 1, None),
        (1, 7, date(2020, 1, 4), 2, 1, date(2020, 1, 4)),
    ]


def test_decomposes_revenue_change_into_price_and_volume_effects(spark):
    yearly_sales = [(2019, 10, 50), (2020, 12, 72), (2022, 1, 9)]
    sales_df = make_df(
        spark,
        SALES,
        [(0, 7, 1, 100, date(year, 1, 1), *totals) for year, *totals in yearly_sales],
    )
    assert rows(trends.compute_price_volume_effects(sales_df)) == [
        (7, 2019, 50, None, None, None),
        (7, 2020, 72, 50, 10.0, 12.0),
        (7, 2022, 9, None, None, None),
    ]
