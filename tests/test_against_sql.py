"""Each job with a SQL statement of its result, checked against DuckDB.

DuckDB reads the same Parquet tables, registered as views under their table
names.  Rows are compared as multisets; floats to six places.
"""

from __future__ import annotations

import pytest

from basketry.plans import category_jobs as CJ
from basketry.plans import partition_jobs as PJ
from basketry.plans import review_jobs as RJ
from basketry.plans import state_jobs as SJ
from compare import assert_same, duck

CASES = {
    "distinct_business_count": (RJ.distinct_business_count, RJ.DISTINCT_BUSINESS_COUNT_SQL),
    "active_user_count": (RJ.active_user_count, RJ.ACTIVE_USER_COUNT_SQL),
    "reviews_per_year": (RJ.reviews_per_year, RJ.REVIEWS_PER_YEAR_SQL),
    "star_review_count": (RJ.star_review_count, RJ.STAR_REVIEW_COUNT_SQL),
    "star_histogram": (RJ.star_histogram, RJ.STAR_HISTOGRAM_SQL),
    "user_review_counts": (RJ.user_review_counts, RJ.USER_REVIEW_COUNTS_SQL),
    "users_over_n_businesses": (RJ.users_over_n_businesses, RJ.USERS_OVER_N_BUSINESSES_SQL),
    "distinct_user_business_pairs": (RJ.distinct_user_business_pairs, RJ.DISTINCT_USER_BUSINESS_PAIRS_SQL),
    "business_review_stats": (RJ.business_review_stats, RJ.BUSINESS_REVIEW_STATS_SQL),
    "yearly_active_users": (RJ.yearly_active_users, RJ.YEARLY_ACTIVE_USERS_SQL),
    "dedupe_reviews": (RJ.dedupe_reviews, RJ.DEDUPE_REVIEWS_SQL),
    "orphan_reviews": (RJ.orphan_reviews, RJ.ORPHAN_REVIEWS_SQL),
    "quarantine_bad_reviews": (RJ.quarantine_bad_reviews, RJ.QUARANTINE_BAD_REVIEWS_SQL),
    "load_stopwords": (RJ.load_stopwords, RJ.LOAD_STOPWORDS_SQL),
    "business_categories": (CJ.business_categories, CJ.BUSINESS_CATEGORIES_SQL),
    "review_business_join": (CJ.review_business_join, CJ.REVIEW_BUSINESS_JOIN_SQL),
    "category_avg_stars": (CJ.category_avg_stars, CJ.CATEGORY_AVG_STARS_SQL),
    "top_categories": (CJ.top_categories, CJ.TOP_CATEGORIES_SQL),
    "top_categories_per_state": (CJ.top_categories_per_state, CJ.TOP_CATEGORIES_PER_STATE_SQL),
    "partition_by_key": (PJ.partition_by_key, PJ.PARTITION_BY_KEY_SQL),
    "partition_profile": (PJ.partition_profile, PJ.PARTITION_PROFILE_SQL),
    "business_partition_skew": (PJ.business_partition_skew, PJ.BUSINESS_PARTITION_SKEW_SQL),
    "partition_report_default": (PJ.partition_report_default, PJ.PARTITION_REPORT_DEFAULT_SQL),
    "partition_report_custom": (PJ.partition_report_custom, PJ.PARTITION_REPORT_CUSTOM_SQL),
    "state_user_business_pairs": (SJ.state_user_business_pairs, SJ.STATE_USER_BUSINESS_PAIRS_SQL),
    "read_pairs_csv": (SJ.read_pairs_csv, SJ.READ_PAIRS_CSV_SQL),
    "state_pair_counts": (SJ.state_pair_counts, SJ.STATE_PAIR_COUNTS_SQL),
}


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(CASES))
def test_sf001(spark, sf001, con_sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), con_sf001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_rows(spark, odd, con_odd, name):
    """Nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert_same(job(spark, odd), con_odd, sql)
