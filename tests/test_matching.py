"""Similarity matching tests on dense random inputs that expose missed or false matches."""

import random
from datetime import date
from tallyhouse.queries import mining
from tallyhouse.schemas import CUSTOMERS, REPS, SALES
from tests import brute_force
from tests.support import assert_equals_sql, sort_rows, rows, write_tables


def test_name_clusters_match_brute_force_on_small_alphabet(spark, tmp_path):
    rng = random.Random(3)
    names = sorted(
        {"".join(rng.choices("aAb😀é ", k=rng.randint(1, 8))) for _ in range(700)}
    )
    rng.shuffle(names)
    customers = [
        (cust_id, name, rng.choice("XY")) for cust_id, name in enumerate(names, -5)
    ]
    folder = write_tables(tmp_path, {CUSTOMERS: customers})

    expected = sort_rows(brute_force.customer_name_clusters(folder))
    assert len({size for *_, size in expected}) > 4
    assert rows(mining.customer_name_clusters(spark, folder)) == expected


def test_rep_overlap_groups_with_skewed_customer_distribution(spark, tmp_path):
    rng = random.Random(4)
    pairs = [
        (rep_id, int(rng.paretovariate(0.45)))
        for rep_id in range(60)
        for _ in range(rng.choice([2, 6, 15, 60]))
    ]
    exactly_15_percent = [(100, -n) for n in range(1, 12)] + [
        (101, -n) for n in range(9, 21)
    ]
    below_15_percent = [(102, -n) for n in range(31, 42)] + [
        (103, -n) for n in range(39, 52)
    ]
    sales = [
        (txn_id, 1, cust_id, rep_id, date(2020, 1, 1), 1, 1)
        for txn_id, (rep_id, cust_id) in enumerate(
            pairs + exactly_15_percent + below_15_percent
        )
    ]
    folder = write_tables(tmp_path, {SALES: sales, REPS: []})

    result_df = mining.rep_overlap_groups(spark, folder)
    assert_equals_sql(result_df, folder, mining.REP_OVERLAP_GROUPS_SQL)
    assert rows(result_df, "rep_id", "link_count")[-4:] == [
        (100, 1),
        (101, 1),
        (102, 0),
        (103, 0),
    ]


def test_name_clustering_handles_very_long_names(spark, tmp_path):
    base_name = "".join(random.Random(5).choices("abcdefg", k=100_000))
    names = [
        base_name,
        base_name[:70_000] + base_name[70_001:],
        f"x{base_name[1:-1]}x",
        "a" * 100_000,
    ]
    names += ["a" * 99_999, "a" * 500 + "b" + "a" * 99_499]
    folder = write_tables(
        tmp_path,
        {CUSTOMERS: [(cust_id, name, "X") for cust_id, name in enumerate(names)]},
    )
    clusters = rows(
        mining.customer_name_clusters(spark, folder), "cust_id", "cluster_id"
    )
    assert clusters == list(enumerate([0, 0, 2, 3, 3, 3]))
