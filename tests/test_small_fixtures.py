"""Small hand-checked inputs with known answers.

All rows here are made up for the test: a few reviews and businesses that
exercise tokens, categories, thresholds and ties, and a few visit baskets.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import categories as C
from basketry.operators import itemsets as I
from basketry.operators import reviews as R
from basketry.operators import words as W
from basketry.plans.state_jobs import state_pairs
from basketry.sources import visits as V

REVIEWS = [
    ("u1", "b1", 5.0, "2018-01-02", "Great food, great (really) service!"),
    ("u1", "b1", 2.0, "2018-03-04", "The food's OK.\nFood  again"),
    ("u1", "b2", 4.0, "2017-05-06", "skip"),
    ("u2", "b2", 2.0, "2017-07-08", "skip"),
    ("u2", "b3", 3.0, "2018-09-10", "a.b [the] \n well-done"),
    ("u3", "b4", 1.0, "2017-11-12", "skip"),
    ("u3", "b9", 2.0, "2016-01-01", "skip"),
]
BUSINESSES = [
    ("b1", "Food, Bars", "NV"),
    ("b2", "Food, Tea, Cafes", "NV"),
    ("b3", None, "AZ"),
    ("b4", "Bars,Pubs, Food", "AZ"),
    ("b5", "Spas", "NV"),
]
VISITS = [
    ("2017", "u1", "9"), ("2017", "u1", "9"), ("2017", "u1", "10"), ("2017", "u1", "11"),
    ("2017", "u2", "9"), ("2017", "u2", "10"), ("2017", "u2", "11"),
    ("2017", "u3", "9"), ("2017", "u3", "10"),
    ("2017", "u4", "11"), ("2017", "u4", "12"),
    ("2016", "u4", "9"),
]


@pytest.fixture(scope="module")
def reviews(spark):
    return spark.createDataFrame(REVIEWS, "user_id string, business_id string, stars double, date string, text string")


@pytest.fixture(scope="module")
def businesses(spark):
    return spark.createDataFrame(BUSINESSES, "business_id string, categories string, state string")


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([("the",)], "word string")


@pytest.fixture(scope="module")
def visit_lines(spark):
    lines = [(0, "v.csv", "year,user_id,business_id")] + [
        (i + 1, "v.csv", ",".join(v)) for i, v in enumerate(VISITS)
    ]
    return spark.createDataFrame(lines, "line_no bigint, file_name string, line string")


def test_statistics(reviews):
    assert R.distinct_business_count(reviews).first()[0] == 5
    assert R.active_user_count(reviews, 2).first()[0] == 1
    assert [(r.year, r.n_reviews) for r in R.reviews_per_year(reviews).orderBy("rank").collect()] == [
        (2018, 3), (2017, 3), (2016, 1)
    ]
    assert R.star_review_count(reviews, 2).first()[0] == 3


def test_words_of_2018(reviews, stop):
    got = {r.word: r.n for r in W.word_counts(reviews, stop, 2018).collect()}
    assert got == {
        "great": 2, "ab": 1, "again": 1, "food": 1, "food's": 1, "ok\nfood": 1,
        "really": 1, "service": 1, "well-done": 1,
    }


def test_category_means(reviews, businesses):
    got = {r.category: r.avg_stars for r in C.category_avg_stars(reviews, businesses).collect()}
    assert got == pytest.approx({"Bars": 3.5, "Cafes": 3.0, "Tea": 3.0, "Food": 2.8, "Bars,Pubs": 1.0})


def test_distinct_businesses_per_user(reviews):
    assert {(r.user_id, r.n_businesses) for r in R.users_over_n_businesses(reviews, 1).collect()} == {
        ("u1", 2), ("u2", 2), ("u3", 2)
    }
    assert R.users_over_n_businesses(reviews, 2).count() == 0


def test_state_pairs_keep_repeats(reviews, businesses):
    got = sorted(tuple(r) for r in state_pairs(reviews, businesses, "NV").collect())
    assert got == [("u1", "b1"), ("u1", "b1"), ("u1", "b2"), ("u2", "b2")]


def _visit_items(visit_lines, case=1, year=2017):
    basket, item = ("user_id", "business_id") if case == 1 else ("business_id", "user_id")
    return B.basket_items(V.visits_of_year(visit_lines, year), basket, item)


def _mined(items, t, **kw):
    found = I.mine_frequent(items, I.thresholds_table(items, t), **kw)
    return {(tuple(r.itemset), r.support) for r in found.collect()}


def test_case_1_and_case_2(visit_lines):
    assert _mined(_visit_items(visit_lines, 1), 2) == {
        (("10",), 3), (("11",), 3), (("9",), 3), (("10", "11"), 2), (("10", "9"), 3), (("11", "9"), 2),
        (("10", "11", "9"), 2),
    }
    assert _mined(_visit_items(visit_lines, 2), 2) == {
        (("u1",), 3), (("u2",), 3), (("u3",), 2), (("u4",), 2), (("u1", "u2"), 3), (("u1", "u3"), 2),
        (("u2", "u3"), 2), (("u1", "u2", "u3"), 2),
    }


def test_candidates_of_two_given_chunks(visit_lines):
    items = _visit_items(visit_lines, 1).withColumn(
        "grp", F.when(F.col("basket_id").isin("u1", "u2"), 0).otherwise(1)
    )
    per_chunk = I.mine_frequent(items, items.select("grp").distinct().withColumn("threshold", F.lit(1).cast("bigint")))
    got = {tuple(r.itemset) for r in per_chunk.select("itemset").distinct().collect()}
    assert got == {("10",), ("11",), ("12",), ("9",), ("10", "11"), ("10", "9"), ("11", "12"), ("11", "9"),
                   ("10", "11", "9")}


def test_pcy_after_dropping_small_baskets(visit_lines):
    items = B.keep_large_baskets(_visit_items(visit_lines, 1), 2)
    assert {r.basket_id for r in items.select("basket_id").distinct().collect()} == {"u1", "u2"}
    got = _mined(items, 2, pcy_buckets=1009)
    assert got == {(s, 2) for s in [("10",), ("11",), ("9",), ("10", "11"), ("10", "9"), ("11", "9"), ("10", "11", "9")]}


def test_no_frequent_itemsets(visit_lines):
    assert _mined(_visit_items(visit_lines, 1, 1900), 2) == set()
    assert _mined(_visit_items(visit_lines, 1), 5) == set()
