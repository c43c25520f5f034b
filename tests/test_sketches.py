"""Sketch-based jobs: estimates within their stated error of the exact answers."""

from __future__ import annotations

import brute
from basketry.operators.sketches import heavy_hitters
from basketry.plans import review_jobs, word_jobs


def test_approx_distinct_businesses(spark, sf001, odd):
    for folder in (sf001, odd):
        exact = brute.read(folder, "review_rows")["business_id"].nunique()
        (row,) = review_jobs.approx_distinct_businesses(spark, folder).collect()
        assert abs(row.n_businesses - exact) <= 0.05 * exact


def test_approx_distinct_reviewers(spark, sf001, odd):
    for folder in (sf001, odd):
        rv = brute.read(folder, "review_rows")
        exact = rv.groupby("business_id", dropna=False)["user_id"].nunique().to_dict()
        got = {r.business_id: r.n_users for r in review_jobs.approx_distinct_reviewers(spark, folder).collect()}
        assert got.keys() == exact.keys()
        for k, n in exact.items():
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_words_within_bounds(spark, sf001, odd):
    for folder in (sf001, odd):
        true = brute.word_counts(folder, 2018)
        total = sum(true.values())
        got = [tuple(r) for r in word_jobs.approx_top_words(spark, folder, i=10, y=2018).orderBy("rank").collect()]
        assert len(got) == min(10, len(true))
        for _, w, n in got:
            assert true[w] <= n <= true[w] + total / 1000
        if true:
            ith = sorted(true.values(), reverse=True)[min(10, len(true)) - 1]
            must = {w for w, n in true.items() if n > ith + total / 1000}
            assert must <= {w for _, w, _ in got}


def test_heavy_hitters_certifies_or_defers(spark):
    # Made-up tokens: one very frequent value among many rare ones.
    rows = [("hot",)] * 5000 + [(f"w{i}",) for i in range(3000)]
    df = spark.createDataFrame(rows, "word string")
    counts, certain = heavy_hitters(df, "word", 1)
    assert certain
    assert [tuple(r) for r in counts.collect()] == [("hot", 5000)]
    _, certain = heavy_hitters(df, "word", 5)
    assert not certain
