"""Rating shifts, rings, review history and stars told from text, against plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from basketry.operators import rings
from basketry.plans import review_jobs


def _partner(tables: str, *columns: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables, "partner_review_rows.parquet"), columns=list(columns))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rating_shifts(spark, folder, request):
    tables, m = request.getfixturevalue(folder), 10
    rows = _partner(tables, "review_id", "business_id", "date", "stars").drop_duplicates("review_id").dropna()
    want = {}
    for business, part in rows[rows.stars.between(1, 5)].groupby("business_id"):
        days, splits = part.date.str[:10], []
        for day in sorted(set(days)):
            old, new = part.stars[days < day], part.stars[days >= day]
            if len(old) >= m and len(new) >= m:
                gain = len(old) * len(new) / len(part) * (new.mean() - old.mean()) ** 2
                splits.append((gain, day, len(old), len(new), old.mean(), new.mean()))
        most = max(splits, default=(0,))[0]
        if most > 1e-9:
            want[business] = next(s[1:] for s in splits if s[0] >= most * (1 - 1e-9))
    got = {r[0]: tuple(r[1:]) for r in review_jobs.rating_shifts(spark, tables).collect()}
    assert got.keys() == want.keys() and (want or folder == "odd")
    assert all(got[k][:3] == want[k][:3] and got[k][3:] == pytest.approx(want[k][3:]) for k in want)


def _plain_rings(rows, m: int) -> dict:
    places, days, links = defaultdict(set), defaultdict(set), defaultdict(set)
    for user, business, date in rows:
        places[user].add(business)
        if date is not None:
            days[user].add((business, date[:10]))
    for a, b in combinations(sorted(places), 2):
        met = len({x for x, _ in days[a] & days[b]})
        if met >= m and 2 * met >= len(places[a] | places[b]):
            links[a].add(b), links[b].add(a)
    out = {}
    for start in sorted(links):
        ring, todo = {start}, [start]
        while todo:
            todo += (new := links[todo.pop()] - ring)
            ring |= new
        out |= {u: (start, len(ring), len(links[u])) for u in ring if u not in out}
    return out


def test_rings_of_equal_users_and_of_chains(spark):
    rows = [(u, b, "2020-01-01 10:00") for u in ("c", "a", "b") for b in "1234"]
    rows += [("d", b, "2020-01-01") for b in "345"] + [("d", "2", "2021-05-05"), ("e", "3", None), ("e", "9", None)]
    rows += [("f", b, "2020-01-01") for b in "2345"] + [("g", b, None) for b in "1234"] + [("h", b, None) for b in "1234"]
    # One that reviews everything meets everyone, but is linked to nobody.
    rows += [("z", str(b), "2020-01-01") for b in range(40)]
    want = _plain_rings(rows, 3)
    assert want["a"] == ("a", 5, 3) and "g" not in want and "z" not in want
    df = spark.createDataFrame(rows + rows[:7], "user_id string, business_id string, date string")
    assert {r[0]: tuple(r[1:]) for r in rings.review_rings(df, 3).collect()} == want
    assert rings.review_rings(df.limit(0), 3).count() == 0
