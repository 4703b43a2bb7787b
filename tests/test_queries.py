"""Tests comparing each exact-result query with its SQL or brute-force reference."""

import inspect
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.queries import reports, streams, warehouse
from tallyhouse.queries.catalog import get_named_queries
from tallyhouse.schemas import TXN_FILES
from tests import brute_force
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_equals_sql,
    sort_rows,
    get_physical_plan,
    rows,
    fetch_sql_rows,
    read_stored_rows,
    write_parquet,
)

QUERIES = get_named_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
BRUTE_FORCE_QUERY_NAMES = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, awkward_dir, empty_dir):
    return {
        "sample": sample_dir,
        "odd": odd_dir,
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def plans():
    """Collect the physical plans of query results and their intermediate Parquet writes."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield captured_plans


@pytest.fixture(scope="module")
def results(request, spark, folders, plans):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    large_data_session = spark.newSession()
    for setting in LARGE_DATA_SETTINGS.items():
        large_data_session.conf.set(*setting)

    def run_query(name, data):
        result_df = QUERIES[name](
            large_data_session if data == "awkward" else spark, folders[data]
        )
        plans.append(get_physical_plan(result_df))
        return result_df.toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases if folders[case[1]]}
    pool.shutdown(cancel_futures=True)


def skip_if_absent(folder):
    if folder is None:
        pytest.skip("these sample tables are not there")


@pytest.mark.parametrize("data", ["sample", "odd", "awkward"])
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERY_NAMES)
def test_query_matches_brute_force(results, folders, name, data):
    skip_if_absent(folders[data])
    expected = sort_rows(getattr(brute_force, name)(folders[data]))
    assert expected
    assert rows(results[name, data].result()) == expected


@pytest.mark.parametrize("data", ["sample", "odd", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, folders, name, data):
    skip_if_absent(folders[data])
    result = results[name, data].result()
    assert result.num_rows
    assert_equals_sql(result, folders[data], SQL_STATEMENTS[name])


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, folders, name, data):
    expected = (
        fetch_sql_rows(folders[data], SQL_STATEMENTS[name])
        if name in SQL_STATEMENTS
        else []
    )
    assert rows(results[name, data].result()) == expected


def test_plans_avoid_cross_joins_row_wise_udfs_and_unpartitioned_windows(
    spark, empty_dir, plans
):
    if not plans:
        plans += [
            get_physical_plan(query(spark, empty_dir)) for query in QUERIES.values()
        ]
    unscalable_pattern = re.compile(
        r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
        r"|Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition"
    )
    assert [plan for plan in plans if unscalable_pattern.search(plan)] == []


def test_ingest_loads_valid_records_for_customers_with_country(
    spark, data_dir, tmp_path
):
    valid_sales = [
        (name, *sale)
        for name, sales in brute_force.read_valid_sales(data_dir).items()
        for sale in sales
    ]
    customers_with_country = {cust for *_, cust, country in valid_sales if country}
    files = read_stored_rows(data_dir, TXN_FILES)
    feed_dir = tmp_path / "feed"
    for offset in (1, 0):
        write_parquet(
            feed_dir / "txn_files.parquet" / f"{offset}.parquet",
            TXN_FILES,
            files[offset::2],
        )
        result = streams.ingest_arriving_files(
            spark, str(feed_dir), str(tmp_path / "store")
        ).toArrow()

    natural_keys = {
        "txn_id": ["src_file", "src_pos"],
        "prod_id": ["prod"],
        "cust_id": ["cust"],
    }
    assert rows(result.drop_columns(list(natural_keys))) == sort_rows(
        sale[:-1] for sale in valid_sales if sale[-2] in customers_with_country
    )
    for surrogate_key, natural_key in natural_keys.items():
        key_rows = sorted(set(rows(result, surrogate_key, *natural_key)))
        assert [row[0] for row in key_rows] == list(range(1, len(key_rows) + 1))
        assert len({row[1:] for row in key_rows}) == len(key_rows)


def test_preview_returns_ten_correct_rows_per_fact_table(spark, data_dir):
    preview_rows = rows(warehouse.preview_facts(spark, data_dir))
    assert Counter(row[0] for row in preview_rows) == {
        "product_facts": 10,
        "rep_facts": 10,
    }
    assert Counter(preview_rows) <= Counter(
        fetch_sql_rows(data_dir, warehouse.PUBLISH_FACTS_TO_DATABASE_SQL)
    )


def test_preview_returns_all_stored_rows_when_under_limit(
    spark, awkward_dir, empty_dir, store
):
    stored_df = warehouse.build_rep_facts(spark, awkward_dir, store.location)
    preview_df = warehouse.preview_facts(spark, empty_dir, 10_000, store.location)
    assert rows(preview_df, *stored_df.columns) == rows(stored_df)


def test_monthly_sales_are_sorted_chronologically(spark, data_dir):
    months = [
        row.month_start for row in reports.monthly_sales(spark, data_dir).collect()
    ]
    assert months == sorted(months)
