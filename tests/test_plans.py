"""Tests for predicate pushdown, pruning, shuffles and broadcasts in physical plans."""

import re

import pytest

from tallyhouse.operators import reports as report_operators
from tallyhouse.plans import warehouse
from tallyhouse.queries import analysis, quality, reports
from tallyhouse.schemas import PRODUCT_FACTS, REP_FACTS
from tallyhouse.sources.drop_folder import read_drop_folder, filter_sales_files
from tallyhouse.sources.tables import TableFolder
from tests.support import get_physical_plan, rows, write_files


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def count_shuffles(df):
    return len(re.findall(r"[-:] Exchange ", get_physical_plan(df)))


def test_year_filter_is_pushed_down_as_date_range(spark, sample_dir):
    plan = get_physical_plan(reports.quarterly_sales(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(txn_date,2020-01-01), LessThanOrEqual(txn_date,2020-12-31)"
        in plan
    )
    assert "ReadSchema: struct<txn_date:date,amount:bigint>" in plan


def test_fact_query_prunes_partitions_by_year(spark, sample_dir, store):
    warehouse.refresh_facts(TableFolder(spark, sample_dir), store, [PRODUCT_FACTS])
    plan = get_physical_plan(
        report_operators.quarterly_product_sales(store.read(PRODUCT_FACTS), 2020, "X")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*year#\d+ = 2020", plan)
    assert "EqualTo(prod_name,X)" in plan


@pytest.mark.parametrize("table", [PRODUCT_FACTS, REP_FACTS])
def test_fact_table_requires_one_shuffle_with_small_dimensions(
    spark, sample_dir, table
):
    assert (
        count_shuffles(warehouse.compute_facts(TableFolder(spark, sample_dir), table))
        == 1
    )


@pytest.mark.parametrize(
    "query, expected",
    [
        (quality.check_foreign_keys, 0),
        (reports.top_reps_global_limit, 1),
        (analysis.approx_heavy_customers, 1),
        (analysis.approx_amount_quantiles, 1),
        (analysis.rep_year_to_date, 2),
    ],
)
def test_shuffle_counts(spark, sample_dir, query, expected):
    assert count_shuffles(query(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "query", [quality.check_warehouse_limits, reports.top_products_per_region]
)
def test_no_broadcast_above_size_threshold(spark, as_if_large, sample_dir, query):
    assert "Broadcast" not in get_physical_plan(query(spark, sample_dir))


def test_non_sales_files_in_drop_folder_are_not_read(spark, configure, tmp_path):
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    folder = write_files(
        tmp_path, {"pharmaSalesTxn-1.xml": "<txns/>", "export.log": "x" * 100}
    )
    files_df = filter_sales_files(read_drop_folder(spark, folder))
    assert rows(files_df, "file_text") == [(b"<txns/>",)]
