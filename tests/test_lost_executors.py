"""Tests that keys and totals stay correct when Spark repeatedly recomputes lost shuffle output."""

import pytest

from tallyhouse.queries import analysis, loading
from tests.support import assert_equals_sql


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "query, statement",
    [
        (loading.load_increment, loading.LOAD_INCREMENT_SQL),
        (analysis.customer_concentration, analysis.CUSTOMER_CONCENTRATION_SQL),
    ],
    ids=["keys", "ranks"],
)
def test_results_match_sql_after_shuffle_output_loss(
    spark, awkward_dir, query, statement
):
    assert_equals_sql(query(spark, awkward_dir), awkward_dir, statement)
