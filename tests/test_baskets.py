import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from tallyhouse.models.baskets import frequent_product_sets
from tallyhouse.schemas import SALES
from tests.support import make_df, rows


@pytest.mark.parametrize("per_pass", [1_000_000, 40])
def test_finds_all_frequent_itemsets_regardless_of_candidates_per_pass(spark, per_pass):
    rng = random.Random(5)
    products = [-3, 2, 9, 10, 11, 100, 2**40, 5]
    baskets = [
        sorted(rng.sample(products, rng.choice([1, 1, 2, 6]))) for _ in range(130)
    ]
    sales = [
        (0, prod_id, cust_id, 1, date(2020, 1, 1), int(prod_id in basket), 1)
        for cust_id, basket in enumerate(baskets)
        for prod_id in products + basket
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, 7)
        for itemset in combinations(basket, size)
    )
    result_df = frequent_product_sets(
        make_df(spark, SALES, sales), candidates_per_pass=per_pass
    )
    assert rows(result_df) == sorted(
        (",".join(map(str, itemset)), len(itemset), count, count / 130)
        for itemset, count in itemset_counts.items()
        if count >= 5
    )
