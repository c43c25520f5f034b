"""Category jobs: category rows, the review-business join and category ratings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import categories as C
from basketry.plans.common import materialise, output_folder
from basketry.sources import tables
from basketry.sources.files import write_json


def _inputs(spark: SparkSession, tables_dir: str, *business_cols: str):
    rv = tables.reviews(spark, tables_dir, "business_id", "stars")
    bz = tables.businesses(spark, tables_dir, "business_id", "categories", *business_cols)
    return rv, bz


def business_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.business_categories(tables.businesses(spark, tables_dir, "business_id", "categories"))


def review_business_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.review_business_join(*_inputs(spark, tables_dir))


def category_avg_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.category_avg_stars(*_inputs(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, n: int = 50, output: str | None = None) -> DataFrame:
    """The top ``n`` categories by mean stars, also written as JSON (rank, category, mean)."""
    top = materialise(C.top_categories(*_inputs(spark, tables_dir), n=n))
    write_json(top, os.path.join(output_folder(spark, output, "top-categories"), "result"), single_file=True)
    return top


def top_categories_per_state(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return C.top_categories_per_state(*_inputs(spark, tables_dir, "state"), n=n)


# Each result stated in SQL (DuckDB, tables as views under their names), for the tests.

BUSINESS_CATEGORIES_SQL = """
SELECT business_id, pos::INT AS position, parts[pos] AS category FROM (
  SELECT business_id, string_split(categories, ', ') AS parts FROM business_rows WHERE categories IS NOT NULL
) , LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS pos)
"""

REVIEW_BUSINESS_JOIN_SQL = """
SELECT r.business_id, b.categories, r.stars
FROM review_rows r JOIN business_rows b ON r.business_id = b.business_id
WHERE b.categories IS NOT NULL
"""

_REVIEW_CATEGORY_PAIRS = """
  SELECT b.state, unnest(string_split(b.categories, ', ')) AS category, r.stars
  FROM review_rows r JOIN business_rows b ON r.business_id = b.business_id
  WHERE b.categories IS NOT NULL
"""

CATEGORY_AVG_STARS_SQL = f"""
SELECT category, count(stars)::BIGINT AS n_reviews, avg(stars)::DOUBLE AS avg_stars
FROM ({_REVIEW_CATEGORY_PAIRS}) GROUP BY category HAVING count(stars) > 0
"""

TOP_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_stars DESC, category)::INT AS rank, category, avg_stars
  FROM (SELECT category, avg(stars)::DOUBLE AS avg_stars FROM ({_REVIEW_CATEGORY_PAIRS})
        GROUP BY category HAVING count(stars) > 0))
WHERE rank <= 50
"""

TOP_CATEGORIES_PER_STATE_SQL = f"""
SELECT state, rank, category, avg_stars FROM (
  SELECT state, row_number() OVER (PARTITION BY state ORDER BY avg_stars DESC, category)::INT AS rank,
         category, avg_stars
  FROM (SELECT state, category, avg(stars)::DOUBLE AS avg_stars FROM ({_REVIEW_CATEGORY_PAIRS})
        WHERE state IS NOT NULL GROUP BY state, category HAVING count(stars) > 0))
WHERE rank <= 10
"""
