"""The physical plans keep the properties the jobs rely on at scale:
filters pushed into the Parquet scan, only the needed columns read, and
partial aggregation before every shuffle of a grouped count."""

from __future__ import annotations

import re

from basketry.plans import category_jobs, review_jobs, state_jobs, word_jobs
from basketry.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)


def test_word_counts_pushes_the_year_and_reads_two_columns(spark, sf001):
    plan = _plan(word_jobs.word_counts(spark, sf001, y=2018))
    assert "StringStartsWith(date,2018)" in plan
    assert "struct<text:string,date:string>" in _read_schemas(plan)


def test_state_extract_pushes_the_state(spark, sf001):
    pairs = state_jobs.state_pairs(
        tables.reviews(spark, sf001, "user_id", "business_id"),
        tables.businesses(spark, sf001, "business_id", "state"),
        "NV",
    )
    plan = _plan(pairs)
    assert "EqualTo(state,NV)" in plan
    assert "struct<user_id:string,business_id:string>" in _read_schemas(plan)


def test_category_means_aggregate_per_business_before_the_join(spark, sf001):
    plan = _plan(category_jobs.category_avg_stars(spark, sf001))
    assert "struct<business_id:string,stars:double>" in _read_schemas(plan)
    assert "struct<business_id:string,categories:string>" in _read_schemas(plan)
    assert plan.count("partial_") >= 2


def test_statistics_read_only_their_columns(spark, sf001):
    for job, schema in (
        (review_jobs.distinct_business_count, "struct<business_id:string>"),
        (review_jobs.star_review_count, "struct<stars:double>"),
        (review_jobs.active_user_count, "struct<user_id:string>"),
    ):
        plan = _plan(job(spark, sf001))
        assert _read_schemas(plan) == [schema]
        assert "partial_" in plan
