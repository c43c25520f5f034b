"""Market-basket jobs against a plain-Python A-Priori over the same lines."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import brute
from basketry.plans import mining_jobs as M


def _sets(df, cols=("itemset", "support")):
    return {tuple(tuple(v) if isinstance(v, list) else v for v in (r[c] for c in cols)) for r in df.collect()}


def test_read_visit_csv(spark, sf001, odd):
    for folder in (sf001, odd):
        want = {(no, fs[0], fs[1], fs[2]) for no, fs in brute.visit_fields(folder) if len(fs) >= 3}
        got = {tuple(r) for r in M.read_visit_csv(spark, folder).collect()}
        assert got == want


def test_quarantine_bad_visits(spark, sf001, odd):
    for folder in (sf001, odd):
        lines = brute.read(folder, "visit_lines")
        first = lines.groupby("file_name")["line_no"].min()
        want = set()
        for no, f, line in zip(lines["line_no"], lines["file_name"], lines["line"]):
            if first[f] == no:
                continue
            text = line.strip()
            fs = text.split(",")
            reason = (
                "blank" if text == "" else
                "header" if text == "year,user_id,business_id" else
                "fields" if len(fs) != 3 else
                "year" if not (len(fs[0]) == 4 and all(c in "0123456789" for c in fs[0])) else
                "empty_id" if not fs[1] or not fs[2] else None
            )
            if reason:
                want.add((int(no), f, reason, line))
        got = {tuple(r) for r in M.quarantine_bad_visits(spark, folder).collect()}
        assert got == want


def test_baskets(spark, sf001, odd):
    for folder in (sf001, odd):
        for case, job in ((1, M.baskets_by_user), (2, M.baskets_by_business)):
            want = {(k, tuple(sorted(v)), len(v)) for k, v in brute.visit_baskets(folder, 2017, case).items()}
            got = {(r[0], tuple(r[1]), r[2]) for r in job(spark, folder).collect()}
            assert got == want


def test_frequent_items_and_thresholds(spark, sf001):
    baskets = brute.visit_baskets(sf001, 2017)
    c = Counter(i for b in baskets.values() for i in b)
    assert {tuple(r) for r in M.frequent_items(spark, sf001).collect()} == {(i, n) for i, n in c.items() if n >= 10}
    n = len(baskets)
    per = Counter(brute.h(k) % 4 for k in baskets)
    want = {(ch, per[ch], n, math.ceil(10 * per[ch] / n)) for ch in range(4)}
    assert {tuple(r) for r in M.chunk_thresholds(spark, sf001).collect()} == want


def test_pair_counts(spark, sf001):
    c = Counter()
    for b in brute.visit_baskets(sf001, 2017).values():
        c.update(combinations(sorted(b), 2))
    got = {(r.item_a, r.item_b): r.support for r in M.pair_counts(spark, sf001).collect()}
    assert got == dict(c)


def test_frequent_itemsets_and_son(spark, sf001, odd):
    for folder in (sf001, odd):
        baskets = brute.visit_baskets(folder, 2017)
        freq = brute.apriori(list(baskets.values()), 10)
        want = {(s, n) for s, n in freq.items()}
        assert _sets(M.frequent_itemsets(spark, folder)) == want
        assert _sets(M.son_verify(spark, folder)) == want
        cands = brute.son_candidates(baskets, 10)
        assert _sets(M.son_candidates_apriori(spark, folder), ("itemset",)) == {(c,) for c in cands}
        support = {}
        for c in cands:
            n = sum(1 for b in baskets.values() if set(c) <= b)
            if n:
                support[c] = n
        assert _sets(M.itemset_support(spark, folder)) == set(support.items())


def test_candidates_are_not_written_again_to_be_verified(spark, sf001, monkeypatch):
    written = []
    monkeypatch.setattr(M, "materialise", lambda df: written.append(df.columns) or df)
    found = _sets(M.son_verify(spark, sf001))
    assert found == set(brute.apriori(list(brute.visit_baskets(sf001, 2017).values()), 10).items())
    assert written == [["grp", "basket_id", "item"]]


def test_frequent_itemsets_low_threshold(spark, sf001):
    baskets = brute.visit_baskets(sf001, 2017)
    want = set(brute.apriori(list(baskets.values()), 3).items())
    assert _sets(M.frequent_itemsets(spark, sf001, t=3)) == want


def test_next_candidates(spark, sf001):
    baskets = brute.visit_baskets(sf001, 2017)
    freq = brute.apriori(list(baskets.values()), 3)
    pairs = {s for s in freq if len(s) == 2}
    items = sorted({i for p in pairs for i in p})
    want = {c for c in combinations(items, 3) if all(s in pairs for s in combinations(c, 2))}
    got = {tuple(r.itemset) for r in M.next_candidates(spark, sf001, t=3).collect()}
    assert got == want


def test_itemsets_by_size(spark, sf001):
    freq = brute.apriori(list(brute.visit_baskets(sf001, 2017).values()), 3)
    rows = M.itemsets_by_size(spark, sf001, t=3).collect()
    assert {r.size for r in rows} == {len(s) for s in freq}
    for r in rows:
        listed = [(tuple(x.itemset), x.support) for x in r.itemsets]
        assert listed == sorted((s, n) for s, n in freq.items() if len(s) == r.size)
        assert r.n_itemsets == len(listed)


def test_frequent_itemsets_per_year(spark, sf001):
    years = {fs[0] for _, fs in brute.visit_fields(sf001) if len(fs) >= 3 and len(fs[0]) == 4 and fs[0].isdigit()}
    want = set()
    for y in years:
        for s, n in brute.apriori(list(brute.visit_baskets(sf001, y).values()), 10).items():
            want.add((y, s, n))
    got = {(r.year, tuple(r.itemset), r.support) for r in M.frequent_itemsets_per_year(spark, sf001).collect()}
    assert got == want


def test_son_apriori_cases(spark, sf001):
    for case, job in ((1, M.son_apriori_case1), (2, M.son_apriori_case2)):
        baskets = brute.visit_baskets(sf001, 2017, case)
        freq = brute.apriori(list(baskets.values()), 10)
        cands = brute.son_candidates(baskets, 10)
        want = {("frequent", s, n) for s, n in freq.items()} | {("candidate", c, None) for c in cands}
        got = {(r.kind, tuple(r.itemset), r.support) for r in job(spark, sf001).collect()}
        assert got == want


def test_son_pcy(spark, sf001, odd):
    for folder in (sf001, odd):
        baskets = brute.state_baskets(folder)
        n = len(baskets)
        t = max(10, math.ceil(6 * n / 100))
        freq = brute.apriori(list(baskets.values()), t)
        cands = brute.son_candidates(baskets, t)
        want = {("frequent", s, v) for s, v in freq.items()} | {("candidate", c, None) for c in cands}
        got = {(r.kind, tuple(r.itemset), r.support) for r in M.son_pcy(spark, folder).collect()}
        assert got == want
        assert _sets(M.son_candidates_pcy(spark, folder), ("itemset",)) == {(c,) for c in cands}
        pairs = {(s[0], s[1], v) for s, v in freq.items() if len(s) == 2}
        assert {tuple(r) for r in M.pcy_frequent_pairs(spark, folder).collect()} == pairs


def test_pcy_frequent_buckets(spark, sf001):
    baskets = brute.state_baskets(sf001)
    t = max(10, math.ceil(6 * len(baskets) / 100))
    c = Counter()
    for b in baskets.values():
        c.update(brute.h(f"{a},{b2}") % 30_000_000 for a, b2 in combinations(sorted(b), 2))
    want = {(k, v) for k, v in c.items() if v >= t}
    assert {tuple(r) for r in M.pcy_frequent_buckets(spark, sf001).collect()} == want


def test_sampled_frequent_itemsets(spark, sf001, odd):
    for folder in (sf001, odd):
        freq = brute.apriori(list(brute.visit_baskets(folder, 2017).values()), 10)
        got = {(tuple(r.itemset), r.support) for r in M.sampled_frequent_itemsets(spark, folder).collect()}
        assert got == {(s, float(n)) for s, n in freq.items()}


def test_sampled_frequent_itemsets_other_seeds(spark, sf001):
    freq = brute.apriori(list(brute.visit_baskets(sf001, 2017).values()), 4)
    for seed in (1, 2):
        got = {(tuple(r.itemset), r.support) for r in M.sampled_frequent_itemsets(spark, sf001, t=4, seed=seed).collect()}
        assert got == {(s, float(n)) for s, n in freq.items()}


def test_no_baskets_give_no_rows(spark, sf001):
    assert M.son_apriori(spark, sf001, y=1900).count() == 0
    assert M.son_pcy(spark, sf001, f=100000).count() == 0
    assert M.sampled_frequent_itemsets(spark, sf001, y=1900).count() == 0
    assert {tuple(r) for r in M.chunk_thresholds(spark, sf001, y=1900).collect()} == {(c, 0, 0, 0) for c in range(4)}


def test_visit_parsing_on_generated_lines(spark):
    """Generated CSV lines with odd padding, empty fields and repeated headers."""
    import random

    from basketry.sources import visits as V

    rng = random.Random(3)
    pieces = ["2017", "2018", "20x7", "u1", "u2", "b1", "b2", "", " ", "\t", "\r", "\xa0", "year", "user_id"]
    rows = []
    for f in range(3):
        rows.append((f * 1000, f"file{f}.csv", "year,user_id,business_id"))
        for j in range(1, 150):
            n = rng.randrange(0, 5)
            line = rng.choice(["", " ", "\t"]) + ",".join(rng.choice(pieces) for _ in range(n)) + rng.choice(["", "\r", "  "])
            rows.append((f * 1000 + j, f"file{f}.csv", line))
    rows.append((5000, "file0.csv", "year,user_id,business_id"))
    lines = spark.createDataFrame(rows, "line_no bigint, file_name string, line string")
    first = {}
    for no, f, _ in rows:
        first[f] = min(first.get(f, no), no)
    want = set()
    for no, f, line in rows:
        fs = line.strip().split(",")
        if no != first[f] and len(fs) >= 3:
            want.add((no, fs[0], fs[1], fs[2]))
    assert {tuple(r) for r in V.read_visit_csv(lines).collect()} == want
