"""Jobs that write reports: the returned rows and the files they leave."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import brute
from basketry.plans import category_jobs, mining_jobs, partition_jobs, review_jobs, state_jobs


def _json_lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out.extend(json.loads(line) for line in fh if line.strip())
    return out


def test_review_report(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        out = str(tmp_path / os.path.basename(folder))
        (row,) = review_jobs.review_report(spark, folder, output=out).collect()
        rv = brute.read(folder, "review_rows")
        assert row.A == rv["business_id"].nunique()
        assert row.B == int((rv.groupby("user_id").size() > 10).sum())
        years = Counter(int(d[:4]) for d in rv["date"] if isinstance(d, str))
        assert [(c.year, c["count"]) for c in row.C] == sorted(years.items(), key=lambda kv: (-kv[1], -kv[0]))
        assert row.D == int((rv["stars"] == 2.0).sum())
        assert list(row.E) == [w for _, w, _ in brute.ranked(brute.word_counts(folder, 2018), 10)]
        (doc,) = _json_lines(os.path.join(out, "report"))
        assert set(doc) == {"A", "B", "C", "D", "E"} and doc["A"] == row.A and doc["E"] == list(row.E)


def test_review_report_overwrites(spark, sf001, tmp_path):
    out = str(tmp_path / "r")
    review_jobs.review_report(spark, sf001, output=out)
    review_jobs.review_report(spark, sf001, m=5, output=out)
    (doc,) = _json_lines(os.path.join(out, "report"))
    rv = brute.read(sf001, "review_rows")
    assert doc["B"] == int((rv.groupby("user_id").size() > 5).sum())


def test_partition_reports(spark, sf001, tmp_path):
    for job, name in ((partition_jobs.partition_report_default, "d"), (partition_jobs.partition_report_custom, "c")):
        out = str(tmp_path / name)
        rows = job(spark, sf001, output=out).collect()
        (summary,) = _json_lines(os.path.join(out, "summary"))
        assert summary["n_partitions"] == len(summary["n_items"])
        assert sum(summary["n_items"]) == len(rows) == len(_json_lines(os.path.join(out, "result")))
    (summary,) = _json_lines(os.path.join(str(tmp_path / "c"), "summary"))
    assert summary["n_partitions"] == 20


def test_custom_partitions_hold_their_rows(spark, sf001, tmp_path):
    out = str(tmp_path / "c")
    rows = partition_jobs.partition_report_custom(spark, sf001, output=out).collect()
    per = Counter(r.partition for r in rows)
    (summary,) = _json_lines(os.path.join(out, "summary"))
    assert summary["n_items"] == [per.get(i, 0) for i in range(20)]
    for r in rows:
        assert r.partition == brute.h(r.user_id) % 20


def test_top_categories_report(spark, sf001, tmp_path):
    out = str(tmp_path / "t")
    rows = category_jobs.top_categories(spark, sf001, n=5, output=out).orderBy("rank").collect()
    assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
    written = _json_lines(os.path.join(out, "result"))
    assert [(x["category"], x["avg_stars"]) for x in sorted(written, key=lambda x: x["rank"])] == [
        (r.category, r.avg_stars) for r in rows
    ]


def test_state_pairs_single_csv(spark, sf001, tmp_path):
    out = str(tmp_path / "new" / "folder")
    rows = state_jobs.state_user_business_pairs(spark, sf001, output=out).collect()
    with open(os.path.join(out, "user_business.csv"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "user_id,business_id"
    assert sorted(lines[1:]) == sorted(f"{r.user_id},{r.business_id}" for r in rows)


def test_son_rejects_bad_arguments(spark, sf001):
    import pytest

    with pytest.raises(ValueError):
        mining_jobs.son_apriori(spark, sf001, case=3)
    with pytest.raises(ValueError):
        mining_jobs.son_apriori(spark, sf001, t=0)


def test_son_report_layout(spark, sf001, tmp_path):
    out = str(tmp_path / "son")
    mining_jobs.son_apriori(spark, sf001, case=1, t=10, output=out)
    lines = _json_lines(os.path.join(out, "report"))
    keys = [(0 if x["kind"] == "Candidates" else 1, x["size"], x["itemset"]) for x in lines]
    assert keys == sorted(keys)
    assert {x["kind"] for x in lines} == {"Candidates", "Frequent Itemsets"}


def test_fpgrowth_equals_apriori(spark, sf001):
    a = {(tuple(r.itemset), r.support) for r in mining_jobs.frequent_itemsets(spark, sf001, t=5).collect()}
    f = {(tuple(r.itemset), r.support) for r in mining_jobs.frequent_itemsets(spark, sf001, t=5, method="fpgrowth").collect()}
    assert a == f and a


def test_scale_settings_grow_with_input():
    from basketry.session import scale_settings

    small = scale_settings(10 << 30, 64)
    big = scale_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
