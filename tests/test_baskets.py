"""Companion products against counting every pair. The orders are made up."""

import random
from collections import Counter
from itertools import permutations

import pytest

from batchgate.operators import baskets
from compare import assert_same_bag


@pytest.mark.parametrize("wholesale", [0, 2, 10])
def test_bought_together_equals_counting_all_pairs(spark, monkeypatch, wholesale):
    monkeypatch.setattr(baskets, "WHOLESALE_USERS", wholesale)
    rng = random.Random(1)
    bought = [(1, p) for p in range(60)] + [(2, p) for p in range(30, 80)] + [(3, 500), (3, 501), (4, 600)]
    bought += [(rng.randint(5, 40), min(int(rng.expovariate(0.05)), 90)) for _ in range(300)]
    products = {}
    for user, product in set(bought):
        products.setdefault(user, []).append(product)
    shared = Counter(pair for own in products.values() for pair in permutations(own, 2))
    expected = []
    for product in {p for p, _ in shared}:
        best = sorted((-n, other) for (p, other), n in shared.items() if p == product)[:5]
        expected += [(product, rank, other, -n) for rank, (n, other) in enumerate(best, 1)]
    orders = spark.createDataFrame(bought, "user_id int, product_id int")
    assert_same_bag(baskets.bought_together(orders).collect(), expected)
