"""Results stay exact when one key holds a large share of the rows.

The input is made up for the test: one user writes a third of all reviews
and holds one very large basket.  Adaptive skew handling is made to trigger
at this small size, so the split paths of the joins run.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

import brute
from basketry.operators import baskets as B
from basketry.operators import itemsets as I
from basketry.operators import reviews as R

SKEW_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture()
def skewed(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    rng = random.Random(5)
    rows = [("hot", f"b{rng.randrange(150)}") for _ in range(1500)]
    rows += [(f"u{rng.randrange(300)}", f"b{rng.randrange(150)}") for _ in range(3000)]
    yield rows
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_user_counts(spark, skewed):
    df = spark.createDataFrame(skewed, "user_id string, business_id string")
    got = {r.user_id: (r.n_reviews, r.n_businesses) for r in R.user_review_counts(df).collect()}
    per = Counter(u for u, _ in skewed)
    distinct = {}
    for u, b in set(skewed):
        distinct[u] = distinct.get(u, 0) + 1
    assert got == {u: (per[u], distinct[u]) for u in per}


def test_hot_basket_pairs_and_itemsets(spark, skewed):
    df = spark.createDataFrame(skewed, "user_id string, business_id string")
    items = B.basket_items(df, "user_id", "business_id")
    baskets = {}
    for u, b in skewed:
        baskets.setdefault(u, set()).add(b)
    pairs = Counter()
    for s in baskets.values():
        pairs.update(combinations(sorted(s), 2))
    got = {(r.item_a, r.item_b): r.support for r in B.pair_counts(items).collect()}
    assert got == dict(pairs)
    want = brute.apriori(list(baskets.values()), 4)
    found = I.mine_frequent(items, I.thresholds_table(items, 4))
    assert {(tuple(r.itemset), r.support) for r in found.collect()} == set(want.items())
