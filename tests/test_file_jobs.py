"""Jobs that write files and read them by path."""

from __future__ import annotations

import glob
import json
import math
from collections import Counter

import brute
import pytest
from basketry.plans import mining_jobs, state_jobs


def _state_baskets(folder: str, f: int = 5) -> dict[str, dict]:
    rv, bz = brute.read(folder, "review_rows"), brute.read(folder, "business_rows").dropna(subset=["state"])
    out: dict[str, dict] = {}
    for (state, user), items in rv.merge(bz[["business_id", "state"]], on="business_id").groupby(["state", "user_id"])["business_id"]:
        if items.nunique() > f:
            out.setdefault(state, {})[user] = sorted(items.unique())
    return out


def _mined(baskets: dict) -> set:
    found = brute.apriori(list(baskets.values()), max(10, math.ceil(6 * len(baskets) / 100)))
    return {(s, len(s), n) for s, n in found.items()}


def _rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_mine_pairs_file_replaces_the_file(spark, sf001, tmp_path):
    baskets, out = _state_baskets(sf001), str(tmp_path)
    want = _mined(baskets["NV"])
    assert want and _rows(mining_jobs.mine_pairs_file(spark, sf001, output=out)) == want
    assert _rows(mining_jobs.mine_pairs_file(spark, sf001, output=out)) == want
    mining_jobs.mine_pairs_file(spark, sf001, state="AZ", output=out)
    header, *lines = (tmp_path / "user_business.csv").read_text().splitlines()
    pairs = state_jobs.state_user_business_pairs(spark, sf001, "AZ", out)
    assert header == "user_id,business_id" and Counter(lines) == Counter(",".join(r) for r in pairs.collect())
    assert [p for p in glob.glob(f"{out}/*staging*")] == []


def test_mining_any_pairs_file(spark, tmp_path):
    """Made-up lines: the header comes twice, a pair too, and fields keep their spaces."""
    lines = ["user_id,business_id"] + [f"u{u},b{b}" for u in range(12) for b in range(4)] + ["user_id,business_id", "u1,b1", "u1, b1"]
    (tmp_path / "pairs.csv").write_text("\n".join(lines))
    got = _rows(mining_jobs.mine_pairs(spark, str(tmp_path / "pairs.csv"), f=3, t=12, output=str(tmp_path / "out")))
    assert len(got) == 15 and (("b0", "b1", "b2", "b3"), 4, 12) in got
    report = [json.loads(x) for p in sorted(glob.glob(f"{tmp_path}/out/report/part*")) for x in open(p)]
    assert [r["itemset"] for r in report if r["kind"] == "Frequent Itemsets"] == [list(s) for s, _, _ in sorted(got, key=lambda r: (r[1], r[0]))]


def test_son_pcy_per_state(spark, sf001, odd, tmp_path):
    for k, folder in enumerate((sf001, odd)):
        out = str(tmp_path / str(k))
        want = {(state, *r) for state, baskets in _state_baskets(folder).items() for r in _mined(baskets)}
        got = _rows(mining_jobs.son_pcy_per_state(spark, folder, output=out))
        assert got == want
        assert {r for r in got if r[0] == "NV"} == {("NV", r.itemset and tuple(r.itemset), r.size, r.support) for r in mining_jobs.son_pcy(spark, folder).where("kind = 'frequent'").collect()}
    pairs = spark.read.csv(f"{out}/pairs", header=True)
    assert pairs.count() == sum(r.n_pairs for r in state_jobs.state_pair_counts(spark, odd).collect() if r.state is not None)
