"""Review statistics jobs (statistics A to E and their per-group forms)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import reviews as R
from basketry.operators import shifts
from basketry.operators import sketches as S
from basketry.operators import words as W
from basketry.plans.common import materialise, output_folder, write_split
from basketry.session import stored
from basketry.sources import tables
from basketry.sources.files import write_json
from basketry.sources.stopwords import load_stopwords as _load_stopwords
from basketry.sources.stopwords import scan_word_list
from basketry.sources.text_files import read_review_json_files


def distinct_business_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_business_count(tables.reviews(spark, tables_dir, "business_id"))


def active_user_count(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    return R.active_user_count(tables.reviews(spark, tables_dir, "user_id"), m)


def reviews_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reviews_per_year(tables.reviews(spark, tables_dir, "date"))


def star_review_count(spark: SparkSession, tables_dir: str, s: float = 2) -> DataFrame:
    return R.star_review_count(tables.reviews(spark, tables_dir, "stars"), s)


def star_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.star_histogram(tables.reviews(spark, tables_dir, "stars"))


def rating_shifts(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    """The day on which each business's partner ratings changed most, ``m`` ratings or more on either side."""
    return shifts.rating_shifts(tables.partner_reviews(spark, tables_dir, "review_id", "business_id", "date", "stars"), m)


def user_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.user_review_counts(tables.reviews(spark, tables_dir, "user_id", "business_id"))


def users_over_n_businesses(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return R.users_over_n_businesses(tables.reviews(spark, tables_dir, "user_id", "business_id"), n)


def distinct_user_business_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_user_business_pairs(tables.reviews(spark, tables_dir, "user_id", "business_id"))


def business_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.business_review_stats(tables.reviews(spark, tables_dir, "business_id", "user_id", "stars"))


def yearly_active_users(spark: SparkSession, tables_dir: str, m: int = 10) -> DataFrame:
    return R.yearly_active_users(tables.reviews(spark, tables_dir, "user_id", "date"), m)


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dedupe_reviews(tables.reviews(spark, tables_dir, *tables.REVIEW_COLUMNS))


def orphan_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.orphan_reviews(
        tables.reviews(spark, tables_dir, "business_id"), tables.businesses(spark, tables_dir, "business_id")
    )


def quarantine_bad_reviews(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write clean reviews and the quarantine as Parquet tables; return the quarantine."""
    out = output_folder(spark, output, "review-quarantine")
    checked = R.check_reviews(tables.reviews(spark, tables_dir, *tables.REVIEW_COLUMNS))
    write_split(checked, R.split_checked_reviews, (os.path.join(out, "clean"), os.path.join(out, "quarantine")))
    return spark.read.parquet(os.path.join(out, "quarantine"))


def approx_distinct_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistic A from a HyperLogLog sketch (relative error well under 5%)."""
    return S.approx_distinct(tables.reviews(spark, tables_dir, "business_id"), "business_id", "n_businesses")


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, the estimated number of distinct reviewers."""
    rv = tables.reviews(spark, tables_dir, "business_id", "user_id")
    return S.approx_distinct_by(rv, "business_id", "user_id", "n_users")


def load_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_stopwords(tables.stopword_lines(spark, tables_dir))


def review_report(
    spark: SparkSession,
    tables_dir: str,
    m: int = 10,
    s: float = 2,
    i: int = 10,
    y: int = 2018,
    output: str | None = None,
) -> DataFrame:
    """Statistics A to E as one record, also written as a JSON report.

    Each statistic is its own aggregate over the pruned review scan; the five
    one-row results are combined side by side by their common constant key.
    """
    rv = tables.reviews(spark, tables_dir, "user_id", "business_id", "stars", "date", "text")
    stop = _load_stopwords(tables.stopword_lines(spark, tables_dir))
    return _report(rv, stop, m, s, i, y, os.path.join(output_folder(spark, output, "review-report"), "report"))


def report_review_file(
    spark: SparkSession, path: str, stopwords_path: str, m: int = 10, s: float = 2, i: int = 10, y: int = 2018, output: str | None = None
) -> DataFrame:
    """The same report over a raw JSON-lines review file (or a folder of them) and a plain word list.

    Lines that are no usable review are left out, and so are dates without a year in statistic C.
    """
    good, _ = read_review_json_files(spark, path)
    # Parsed once; each statistic then reads its own columns.
    rv = stored(good.select("user_id", "business_id", "stars", "date", "text"), "parsed-reviews")
    report = os.path.join(output_folder(spark, output, "review-file-report"), "report")
    return _report(rv, scan_word_list(spark, stopwords_path), m, s, i, y, report)


def _report(rv: DataFrame, stop: DataFrame, m: int, s: float, i: int, y: int, path: str) -> DataFrame:
    """Statistics A to E of the reviews ``rv`` as one row, also written as JSON at ``path``."""
    a = R.distinct_business_count(rv).select(F.col("n_businesses").alias("A"))
    b = R.active_user_count(rv, m).select(F.col("n_users").alias("B"))
    c = R.reviews_per_year(rv).where("year is not null").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "year", "n_reviews"))),
            lambda x: F.struct(x["year"].alias("year"), x["n_reviews"].alias("count")),
        ).alias("C")
    )
    d = R.star_review_count(rv, s).select(F.col("n_reviews").alias("D"))
    e = W.top_words(rv, stop, i, y).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "word"))), lambda x: x["word"]).alias("E")
    )
    e = e.select(F.coalesce("E", F.array().cast("array<string>")).alias("E"))
    key = F.lit(1).alias("k")
    parts = [df.select(key, *df.columns) for df in (a, b, c, d, e)]
    report = parts[0]
    for p in parts[1:]:
        report = report.join(p, "k")
    report = materialise(report.select("A", "B", "C", "D", "E"))
    write_json(report, path, single_file=True)
    return report


# Each result stated in SQL (DuckDB, tables as views under their names), for the tests.

DISTINCT_BUSINESS_COUNT_SQL = "SELECT count(DISTINCT business_id)::BIGINT AS n_businesses FROM review_rows"

ACTIVE_USER_COUNT_SQL = """
SELECT count(*)::BIGINT AS n_users
FROM (SELECT user_id FROM review_rows GROUP BY user_id HAVING count(*) > 10)
"""

REVIEWS_PER_YEAR_SQL = """
SELECT row_number() OVER (ORDER BY n_reviews DESC, year DESC)::INT AS rank, year, n_reviews
FROM (SELECT CAST(substr(date, 1, 4) AS INT) AS year, count(*)::BIGINT AS n_reviews
      FROM review_rows WHERE date IS NOT NULL GROUP BY 1)
"""

STAR_REVIEW_COUNT_SQL = "SELECT count(*) FILTER (WHERE stars = 2)::BIGINT AS n_reviews FROM review_rows"

STAR_HISTOGRAM_SQL = "SELECT stars, count(*)::BIGINT AS n_reviews FROM review_rows GROUP BY stars"

USER_REVIEW_COUNTS_SQL = """
SELECT user_id, count(*)::BIGINT AS n_reviews, count(DISTINCT business_id)::BIGINT AS n_businesses
FROM review_rows GROUP BY user_id
"""

USERS_OVER_N_BUSINESSES_SQL = """
SELECT user_id, count(DISTINCT business_id)::BIGINT AS n_businesses
FROM review_rows GROUP BY user_id HAVING count(DISTINCT business_id) > 10
"""

DISTINCT_USER_BUSINESS_PAIRS_SQL = "SELECT DISTINCT user_id, business_id FROM review_rows"

BUSINESS_REVIEW_STATS_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews, count(DISTINCT user_id)::BIGINT AS n_users,
       count(stars)::BIGINT AS n_rated, sum(stars)::DOUBLE AS sum_stars, avg(stars)::DOUBLE AS avg_stars
FROM review_rows GROUP BY business_id
"""

YEARLY_ACTIVE_USERS_SQL = """
SELECT year, count(*) FILTER (WHERE n > 10)::BIGINT AS n_users, sum(n)::BIGINT AS n_reviews
FROM (SELECT CAST(substr(date, 1, 4) AS INT) AS year, user_id, count(*) AS n
      FROM review_rows WHERE date IS NOT NULL GROUP BY 1, 2)
GROUP BY year
"""

DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM review_rows"

ORPHAN_REVIEWS_SQL = """
SELECT business_id, count(*)::BIGINT AS n_reviews FROM review_rows
WHERE business_id NOT IN (SELECT business_id FROM business_rows WHERE business_id IS NOT NULL)
GROUP BY business_id
"""

QUARANTINE_BAD_REVIEWS_SQL = """
SELECT review_id, any_value(reasons) AS reasons FROM (
  SELECT review_id, list_filter([
      CASE WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'stars' END,
      CASE WHEN date IS NULL OR NOT regexp_full_match(substr(date, 1, 4), '[0-9]{4}') THEN 'date' END,
      CASE WHEN text IS NULL THEN 'text' END], lambda x: x IS NOT NULL) AS reasons
  FROM review_rows)
WHERE len(reasons) > 0 GROUP BY review_id
"""

LOAD_STOPWORDS_SQL = "SELECT DISTINCT word FROM stopword_lines"
