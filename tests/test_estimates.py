"""Tests that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.queries import analysis
from tallyhouse.queries.shared_sql import DETAILED_SALES
from tests.support import rows, fetch_sql_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def sales_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, sales_dir):
    exact = fetch_sql_rows(
        sales_dir,
        f"""WITH {DETAILED_SALES}
        SELECT prod_id, period, count(*), count(DISTINCT cust_id)
        FROM (SELECT *, unnest([year || '-' || quarter, year::TEXT, 'all']) AS period FROM sales)
        GROUP BY ALL""",
    )
    estimated = rows(analysis.approx_distinct_customers(spark, sales_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    errors = [
        (abs(approx_row[3] - exact_row[3]), exact_row[3])
        for approx_row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(0.15 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_amount_quantiles(spark, sales_dir):
    exact = fetch_sql_rows(
        sales_dir,
        f"""WITH {DETAILED_SALES}
        SELECT year, region, count(*), list(amount ORDER BY amount) FROM sales GROUP BY ALL""",
    )
    estimated = rows(analysis.approx_amount_quantiles(spark, sales_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (_, _, count, *quantiles), (*_, amounts) in zip(estimated, exact):
        tolerance = 0.001 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_hitter_customers(spark, sales_dir):
    exact = fetch_sql_rows(
        sales_dir,
        """SELECT rep_id, cust_id, (sum(count(*)) OVER (PARTITION BY rep_id))::BIGINT, count(*)
        FROM salestxn GROUP BY rep_id, cust_id""",
    )
    estimated = rows(analysis.approx_heavy_customers(spark, sales_dir))
    estimated_counts = {row[:3]: row[3] for row in estimated}
    exact_counts = {row[:3]: row[3] for row in exact}
    assert {
        key for key, count in exact_counts.items() if count >= 0.02 * key[2]
    } <= estimated_counts.keys()
    for key, estimate in estimated_counts.items():
        assert exact_counts[key] >= 0.01 * key[2] >= abs(estimate - exact_counts[key])
