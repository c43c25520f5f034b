"""SON mining of small baskets against counting every subset, with and without broadcasts."""

from itertools import combinations
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.functions.hashing import hash_bucket
from basketry.operators import extensions
from basketry.operators import itemsets as I
from basketry.operators import joins

BASKETS = {f"u{i}": [c for j, c in enumerate("abcdefg") if (i * 7 + j * j) % (j + 2) < 2] for i in range(24)}


def _subset_counts(baskets):
    return Counter(s for b in baskets for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))


@pytest.mark.parametrize("bound, buckets", [(joins.BROADCAST_BYTES, None), (-1, None), (joins.BROADCAST_BYTES, 50), (-1, 50)])
def test_son_counts_per_chunk(spark, monkeypatch, bound, buckets):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", bound)
    t, n_chunks = 7, 3
    rows = [(0, u, c) for u, b in BASKETS.items() for c in b]
    items = spark.createDataFrame(rows, "grp int, basket_id string, item string")
    users = spark.createDataFrame([(u,) for u in BASKETS], "u string")
    chunks = {u: c for u, c in users.select("u", hash_bucket("u", n_chunks)).collect() if BASKETS[u]}
    want = set()
    for c in range(n_chunks):
        own = [BASKETS[u] for u in chunks if chunks[u] == c]
        least = -(-t * len(own) // len(chunks))
        want |= {s for s, n in _subset_counts(own).items() if n >= least}
    candidates, frequent = I.son_mine(items, t, n_chunks, buckets)
    got = [tuple(r.itemset) for r in candidates.collect()]
    assert sorted(got) == sorted(want)
    total = {s: n for s, n in _subset_counts(BASKETS.values()).items() if n >= t}
    assert {tuple(r.itemset): r.support for r in frequent.collect()} == total
    assert max(map(len, total)) > 2


def _rows(baskets):
    return [(0, u, c) for u, b in baskets.items() for c in b]


@pytest.mark.parametrize("wide, block", [(0, 1), (0, 1 << 21), (1 << 20, 1)])
def test_itemsets_of_wide_starts_and_small_blocks(spark, monkeypatch, wide, block):
    monkeypatch.setattr(I, "START_ROWS", wide)
    monkeypatch.setattr(extensions, "BLOCK", block)
    items = spark.createDataFrame(_rows(BASKETS), "grp int, basket_id string, item string")
    got = {tuple(r.itemset): (r.size, r.support) for r in I.mine_frequent(items, I.thresholds_table(items, 4)).collect()}
    assert got == {s: (len(s), n) for s, n in _subset_counts(BASKETS.values()).items() if n >= 4}


@pytest.mark.parametrize("together", [1, 500_000])
def test_candidates_are_counted_however_they_are_dealt_out(spark, monkeypatch, together):
    monkeypatch.setattr(I, "TOGETHER", together)
    items = spark.createDataFrame(_rows(BASKETS), "grp int, basket_id string, item string")
    counts = _subset_counts(BASKETS.values())
    asked = spark.createDataFrame([(list(s),) for s in [*counts, *list(counts)[:5], ("a", "z"), ("z",)]], "itemset array<string>")
    got = I.count_candidates(items, asked).collect()
    assert sorted((tuple(r.itemset), r.support) for r in got) == sorted(counts.items())


def test_many_candidates_are_packed_into_few_rows_to_be_counted(spark):
    names = "abcdefghijk"
    asked = [(list(s), s[0], 0, 1) for k in range(1, len(names) + 1) for s in combinations(names, k)]
    packs = extensions.packed_itemsets(spark.createDataFrame(asked, "itemset array<string>, first string, heap long, slices long").coalesce(1))
    assert packs.count() == len(names)


def test_itemsets_of_one_start_are_written_by_several_tasks(spark):
    names = "abcdefghijk"
    items = spark.createDataFrame(_rows({u: names for u in ("u1", "u2", "u3")}), "grp int, basket_id string, item string")
    found = I.mine_frequent(items, I.thresholds_table(items, 3)).where("size > 2 and array_contains(itemset, 'a')")
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 2 ** 10 - 1 - 10
    assert max(r["count"] for r in tasks) < 2 ** 9


def test_pairs_are_counted_where_their_start_is_searched(spark, monkeypatch):
    counted = []
    reaching = I._reaching
    monkeypatch.setattr(I, "_reaching", lambda rows, key, *more: counted.append(key) or reaching(rows, key, *more))
    items = spark.createDataFrame(_rows(BASKETS), "grp int, basket_id string, item string")
    found = I.mine_frequent(items, I.thresholds_table(items, 4), max_size=2)
    assert found.where("size = 2").count() == sum(n >= 4 for s, n in _subset_counts(BASKETS.values()).items() if len(s) == 2)
    assert counted == ["item"]


def test_what_few_sampled_baskets_share_is_not_mined(spark, monkeypatch):
    users = spark.createDataFrame([(0, f"u{i}", "x") for i in range(60)], "grp int, basket_id string, item string")
    sampled = sorted(r.basket_id for r in I.sample_baskets(users, 0.2, 17).collect())
    assert len(sampled) > 3
    alike = spark.createDataFrame([(0, u, c) for u in sampled[:3] for c in "abcdefghij"], users.schema)
    sizes = []
    mine = I.mine_frequent
    monkeypatch.setattr(I, "mine_frequent", lambda *a, **b: (found := mine(*a, **b), sizes.append(found.count()))[0])
    found = I.sampled_frequent_itemsets(users.union(alike), 10).collect()
    assert [(r.itemset, r.support) for r in found] == [(["x"], 60)]
    assert max(sizes) == 1
