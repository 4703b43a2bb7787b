"""End-to-end CLI tests, from XML input files to reports, using ten manually verified sales."""

import json
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.cli import main
from tallyhouse.operators import reports
from tallyhouse.plans import warehouse
from tallyhouse.sources.store import TableStore
from tests.support import make_xml_document, rep_xml, rows, make_sale_xml, write_files

# All people, customers and products are fictional test data.
REPS = [
    (100, "Ada", "North", "EMEA"),
    (200, "Ben", "Oak", "West"),
    (300, "Cy", "Pine", "East"),
    (400, "Di", "Quill", "South America"),
    (500, "Eve", "Reed", "EMEA"),
    (600, "Fay", "Stone", "West"),
    (700, "Gus", "Thorn", "East"),
]
FIELDS = ("txn_date", "cust", "prod", "qty", "amount", "country", "rep_id")
FILES = {
    "pharmaSalesTxn-10.xml": [
        ("1/5/2020", "Zenith", "Zorvex", "10", "100", "USA", "100"),
        ("01/20/2020", "Acme", "Zorvex", "5", "50", "USA", "200"),
        ("3/31/2020", "Zenith", "Dorvexamol", "2", "300", "Brazil", "300"),
        ("4/1/2020", "O'Brien & Co", "Dorvexamol", "1", "200.9", "Germany", "400"),
        ("4/1/2020", "O'Brien & Co", "Dorvexamol", "1", "200.9", "Germany", "400"),
    ],
    "pharmaSalesTxn-2.xml": [
        ("9/30/2020", "Acme", "Mendax", "3", "120", "Germany", "500"),
        ("10/1/2020", "Delta", "Zorvex", "4", "50", "Brazil", "600"),
        ("2/30/2020", "Delta", "Unsold", "1", "", "Brazil", "600"),
        ("12/31/2020", "O'Brien & Co", "Mendax", "1", "-20", "Germany", "100"),
        ("1/1/2021", "Zenith", "Dorvexamol", "9", "900", "USA", "200"),
        ("2/28/2021", "Delta", "Mendax", "1", "70", "Brazil", "999"),
        ("3/1/2021", "Nowhere", "Mendax", "1", "5", None, "100"),
    ],
    "notes.xml": [("1/5/2020", "Ignored", "Zorvex", "1", "1", "USA", "100")],
}
SALES_TABLES = (schemas.PRODUCTS, schemas.CUSTOMERS, schemas.SALES)


@pytest.fixture(scope="module")
def drop_folder(tmp_path_factory):
    xml_files = {
        name: make_xml_document(
            *(make_sale_xml(**dict(zip(FIELDS, sale))) for sale in sales)
        )
        for name, sales in FILES.items()
    }
    xml_files["pharmaReps.xml"] = make_xml_document(
        *(rep_xml(f"r{rep_id}", *rest) for rep_id, *rest in REPS)
    )
    xml_files["pharmaSalesTxn-3.xml"] = "<txns>" + make_sale_xml()
    xml_files["pharmaSalesTxn-4.xml"] = make_xml_document(make_sale_xml("sale"))
    return write_files(tmp_path_factory.mktemp("drop"), xml_files)


@pytest.fixture(scope="module")
def loaded(spark, drop_folder, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("tables"))
    main(["load", drop_folder, location], spark)
    main(["warehouse", location, location], spark)
    main(["report", location, location], spark)
    return TableStore(spark, location)


def test_surrogate_keys_and_customer_country_follow_first_occurrence(loaded):
    assert rows(loaded.read(schemas.REPS)) == REPS
    assert rows(loaded.read(schemas.PRODUCTS)) == [
        (1, "Zorvex"),
        (2, "Dorvexamol"),
        (3, "Mendax"),
    ]
    assert rows(loaded.read(schemas.CUSTOMERS)) == [
        (1, "Zenith", "USA"),
        (2, "Acme", "USA"),
        (3, "O'Brien & Co", "Germany"),
        (4, "Delta", "Brazil"),
    ]
    amounts = [100, 50, 300, 200, 200, 120, 50, -20, 900, 70]
    assert rows(loaded.read(schemas.SALES), "txn_id", "amount") == list(
        enumerate(amounts, 1)
    )


def test_rejected_inputs_and_unknown_rep_sales_are_recorded(loaded):
    assert rows(loaded.read(schemas.REJECTED_FILES), "src_file", "status") == [
        ("pharmaSalesTxn-3.xml", "malformed"),
        ("pharmaSalesTxn-4.xml", "unexpected_tag"),
    ]
    src_file = "pharmaSalesTxn-2.xml"
    assert rows(loaded.read(schemas.REJECTED_RECORDS)) == [
        (src_file, 3, *FILES[src_file][2], "unreadable txn_date, missing amount"),
        (src_file, 7, *FILES[src_file][6], "customer without country"),
    ]
    assert rows(loaded.read(schemas.UNKNOWN_REP_SALES)) == [(10, 999, 70)]


def test_facts_retain_apparent_duplicates_and_unknown_reps(loaded):
    product_facts, rep_facts = (
        rows(loaded.read(table)) for table in warehouse.FACT_TABLES
    )
    assert len(product_facts) == len(rep_facts) == 9
    assert product_facts[:2] == [
        (1, "Zorvex", 2020, "Q1", 1, "USA", sold) for sold in (50, 100)
    ]
    assert rep_facts[-1] == (999, None, None, None, 2021, "Q1", 2, "Mendax", 70)


def test_standard_reports(loaded):
    reports_df = reports.build_standard_reports(
        *map(loaded.read, warehouse.FACT_TABLES), 2020, "Dorvexamol"
    )
    expected = {
        "best_product": {"Dorvexamol": 700},
        "quarterly_product_sales": {"Q1": 300, "Q2": 400},
        "quarterly_sales": {"Q1": 450, "Q2": 400, "Q3": 120, "Q4": 30},
        "rep_sales": {
            "100": 80,
            "200": 50,
            "300": 300,
            "400": 400,
            "500": 120,
            "600": 50,
        },
    }
    assert rows(reports_df, "answer", "item", "total_sold") == [
        (report_name, *row)
        for report_name, totals in expected.items()
        for row in totals.items()
    ]


def test_global_limit_returns_one_year_and_per_year_ranking_returns_all(loaded):
    first_year = [(2020, n, rep) for n, rep in enumerate([400, 300, 500, 100, 200], 1)]
    assert (
        rows(loaded.read(schemas.REPORT_TOP_REPS), "year", "line_no", "rep_id")
        == first_year
    )
    ranking_df = reports.top_reps_per_year(loaded.read(schemas.REP_FACTS))
    assert rows(ranking_df, "year", "rank", "rep_id") == [
        *first_year,
        (2021, 1, 200),
        (2021, 2, 999),
    ]


def test_monthly_series_and_summary(loaded):
    series = rows(loaded.read(schemas.REPORT_MONTHLY))
    assert series[0] == (1, 2020, 1, date(2020, 1, 1), "Jan 2020", 150)
    assert [row[-1] for row in series] == [150, 300, 400, 120, 50, -20, 900, 70]
    summary = rows(reports.monthly_summary(loaded.read(schemas.REP_FACTS)))
    assert summary[0] == (2020, 4, 400, 12, -20, 1000 / 6)


def test_full_refresh_is_idempotent(spark, drop_folder, loaded):
    tables = (*SALES_TABLES, schemas.REPS, schemas.LOAD_LOG, *warehouse.FACT_TABLES)
    before = [rows(loaded.read(table)) for table in tables]
    main(["load", drop_folder, loaded.location], spark)
    warehouse.refresh_facts(loaded, loaded)
    assert [rows(loaded.read(table)) for table in tables] == before


@pytest.mark.parametrize("command", ["resume", "ingest"])
def test_resume_and_ingest_match_full_load(spark, drop_folder, loaded, store, command):
    main([command, drop_folder, store.location], spark)
    main(["warehouse", store.location, store.location, "--touched-years"], spark)
    for table in (*SALES_TABLES, schemas.LOAD_LOG, *warehouse.FACT_TABLES):
        assert rows(store.read(table)) == rows(loaded.read(table))


def test_warehouse_refresh_aborts_on_missing_source(spark, loaded, tmp_path):
    with pytest.raises(SystemExit, match="no tables"):
        main(["warehouse", str(tmp_path / "typo"), loaded.location], spark)


def test_named_query_result_can_be_saved(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "top_reps_global_limit",
            sample_dir,
            "--set",
            "k=2",
            "--save",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).count() == 2
