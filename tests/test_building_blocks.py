"""Tests for the operators that keep job results exact and partitions balanced on skewed data."""

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import find_key_gaps, find_duplicate_serial_keys
from tallyhouse.operators.lookup import _salts_by_key_hash, lookup
from tallyhouse.operators.numbering import number_rows, running_totals
from tests.brute_force import find_connected_components
from tests.support import make_df, rows


@pytest.fixture
def skewed(spark, as_if_large, configure):
    """Return a skewed DataFrame where half the rows have key 0 and some keys are null."""
    configure({"spark.sql.shuffle.partitions": "8"})
    return spark.range(20_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 999, 7)) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert rows(lookup(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark, skewed):
    joined_df = lookup(
        skewed, spark.range(500).selectExpr("id AS key", "-id AS value"), "key"
    )
    partition_sizes = rows(joined_df.groupBy(F.spark_partition_id()).count(), "count")
    assert max(partition_sizes)[0] < 20_000 / 4


def test_salt_counts_follow_key_frequency_with_many_hot_keys(spark, configure):
    configure({"spark.sql.shuffle.partitions": "200"})
    df = spark.range(2_000_000).selectExpr(
        "IF(id % 4 = 0, id, -1 - id DIV 4 % 150) AS key"
    )
    salt_counts = _salts_by_key_hash(df, ["key"])
    assert len(salt_counts) == 150 and max(salt_counts.values()) < 16
    assert _salts_by_key_hash(spark.range(100_000), ["id"]) == {}


def test_row_numbering_is_contiguous_and_splits_skewed_group(skewed):
    numbered_df = number_rows(
        skewed.fillna(-1), ["key", F.desc("id")], "n", after=2**40
    )
    ordered_rows = rows(numbered_df, "n", "key", "id")
    assert [n for n, *_ in ordered_rows] == list(range(2**40 + 1, 2**40 + 20_001))
    assert ordered_rows == sorted(ordered_rows, key=lambda row: (row[1], -row[2]))
    assert (
        numbered_df.filter("key = 0").select(F.input_file_name()).distinct().count()
        >= 4
    )


def test_running_totals_restart_in_each_group(skewed):
    three_groups_df = skewed.selectExpr("id", "coalesce(key % 3, 0) AS key")
    result = rows(running_totals(three_groups_df, ["key"], ["id"], "id"))
    for key in range(3):
        ids, _, ranks, running_sums, totals = zip(
            *(row for row in result if row[1] == key)
        )
        assert ranks == tuple(range(1, len(ids) + 1))
        assert running_sums == tuple(accumulate(ids))
        assert set(totals) == {sum(ids)}


@pytest.mark.parametrize(
    "keys",
    [
        [-3, 0],
        list(range(1, 129)),
        [2, 2, 64, 65, 128, 130, 193, 2**63 - 2, 2**63 - 1],
        random.Random(1).sample(range(-20, 600), 500),
    ],
)
def test_finds_key_gaps(spark, keys):
    used_keys = sorted({0, *(key for key in keys if key > 0)})
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(used_keys) if b - a > 1]
    assert rows(find_key_gaps(make_df(spark, "id BIGINT", zip(keys)), "id")) == expected


def test_finds_duplicate_serial_keys(spark):
    df = make_df(spark, "id BIGINT", zip([*range(-70, 300), -64, 63, 63, 200]))
    assert rows(find_duplicate_serial_keys(df, "id")) == [(-64, 2), (63, 3), (200, 2)]


def test_connected_components_on_chain_star_and_random_graphs(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    edges = [*pairwise(range(300)), *((1000, n) for n in range(1001, 1300))]
    edges += [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)]
    edges_df = make_df(spark, "a BIGINT, b BIGINT", edges).repartition(8)
    labels = dict(rows(connected_components(edges_df)))

    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == expected.keys()
    assert all(
        labels[node] == labels[min(component)] for node, component in expected.items()
    )
    assert all(labels[node] in component for node, component in expected.items())
