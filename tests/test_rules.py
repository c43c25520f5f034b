"""Rules, recommendations, sequences, ratings, keywords and clusters against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import brute
import numpy as np
import pandas as pd
import pytest
from basketry.operators import keywords as K
from basketry.operators import ratings as T
from basketry.operators import sequences as Q
from basketry.plans import  word_jobs


def _plain_rules(baskets: dict, t: int) -> dict:
    found = brute.apriori(list(baskets.values()), t)
    return {(tuple(x for x in s if x != j), j): (n, Fraction(n, found[tuple(x for x in s if x != j)]), found[(j,)])
            for s, n in found.items() if len(s) > 1 for j in s}


def _plain_sequences(visits: list[tuple], t: int) -> dict:
    """Every supported sequence, by walking through each person's visits."""
    by = defaultdict(list)
    for person, item, at in set(visits):
        by[person].append((at, item))

    def follows(rows, sequence):
        end = ""
        for item in sequence:
            later = [at for at, i in rows if i == item and at > end]
            if not later:
                return False
            end = min(later)
        return True

    items = sorted({i for _, i, _ in visits})
    found, level = {}, [()]
    while level:
        counts = {s + (i,): sum(follows(rows, s + (i,)) for rows in by.values()) for s in level for i in items}
        level = [s for s, n in counts.items() if n >= t]
        found |= {s: counts[s] for s in level}
    return found


def test_frequent_sequences_of_made_up_visits(spark):
    rng = random.Random(4)
    visits = [(f"p{rng.randrange(30)}", rng.choice("aabbcde"), f"2017-0{rng.randrange(1, 6)}-01" + rng.choice(["", " 08:00:00"])) for _ in range(260)]
    got = Q.frequent_sequences(spark.createDataFrame(visits + visits[:40], "person string, item string, at string"), 10)
    want = _plain_sequences(visits, 10)
    assert {tuple(r.sequence): r.support for r in got.collect()} == want
    assert max(map(len, want)) > 2 and any(len(set(s)) < len(s) for s in want)


def test_predictions_find_planted_differences(spark):
    rng = np.random.default_rng(0)
    users, shops = rng.normal(0, 0.7, 60), rng.normal(0, 0.7, 40)
    rows = [(f"u{u}", f"s{s}", float(3 + users[u] + shops[s] + rng.normal(0, 0.3))) for u in range(60) for s in range(40) if rng.random() < 0.4]
    learned, asked = pd.DataFrame(rows[::2]), rows[1::2] + [("new", "s1", 0.0), ("u1", "new", 0.0), ("new", "new", 0.0)]
    schema = "user_id string, business_id string, value double"
    got = T.predicted_ratings(spark.createDataFrame(rows[::2], schema), spark.createDataFrame(asked, schema)).toPandas()
    known = got[(got.user_id != "new") & (got.business_id != "new")]
    assert math.sqrt(((known.prediction - known.value) ** 2).mean()) < 0.45 < 0.8 < known.value.std()
    new = got.set_index(["user_id", "business_id"]).prediction
    assert new["new", "new"] == pytest.approx(learned[2].mean()) and new["new", "s1"] != new["u1", "new"]
    assert T.predicted_ratings(spark.createDataFrame([], schema), spark.createDataFrame(asked, schema)).count() == 0


def _plain_keywords(counts: dict, groups: dict, n: int) -> dict:
    """``counts[key][word]``, ``groups[key]``: the score of every typical word, by group."""
    whole = sum((counts[k] for k in counts if groups.get(k)), Counter())
    out = {}
    for g in {g for k in counts for g in groups.get(k, ())}:
        own = sum((counts[k] for k in counts if g in groups.get(k, ())), Counter())
        t, scores = own.total(), {}
        s = whole.total() - t
        for w, a in own.items():
            b = whole[w] - a
            if s and a * s > b * t:
                p = (a + b) / (t + s)
                scores[w] = 2 * (a * math.log(a / (t * p)) + (b * math.log(b / (s * p)) if b else 0))
        out[g] = sorted(((-v, w) for w, v in scores.items()))[:n]
    return {g: v for g, v in out.items() if v}


def _check_keywords(got, want):
    by = defaultdict(dict)
    for r in got:
        by[r.category][r.rank] = (r.score, r.word)
    assert by.keys() == want.keys()
    for g, words in want.items():
        assert [by[g][k + 1][0] for k in range(len(words))] == pytest.approx([-v for v, _ in words], rel=1e-9)


def test_category_keywords(spark, sf001, odd):
    for folder in (sf001, odd):
        stop, counts = brute.stopwords(folder), defaultdict(Counter)
        rv = brute.read(folder, "review_rows").drop_duplicates("review_id")
        for b, text in zip(rv["business_id"], rv["text"]):
            counts[b].update(w for w in brute.tokens(text) if w not in stop)
        bz = brute.read(folder, "business_rows").dropna(subset=["categories"])
        groups = {b: set(c.split(", ")) for b, c in zip(bz["business_id"], bz["categories"])}
        _check_keywords(word_jobs.category_keywords(spark, folder).collect(), _plain_keywords(counts, groups, 10))


def test_keywords_of_the_only_group(spark):
    counts = spark.createDataFrame([("b", "w", 3)], "business_id string, word string, n long")
    members = spark.createDataFrame([("b", "c")], "business_id string, category string")
    assert K.keywords(counts, members, 10).count() == 0


def _similar(sets: dict, s: float, least: int) -> dict:
    keys, out = sorted(k for k, v in sets.items() if len(v) >= 3), {}
    for x, a in enumerate(keys):
        for b in keys[x + 1:]:
            n = len(sets[a] & sets[b])
            if n >= least and n / len(sets[a] | sets[b]) >= s:
                out[a, b] = (n, n / len(sets[a] | sets[b]))
    return out
