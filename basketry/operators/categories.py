"""Business categories and category ratings.

Categories are split on the exact string ``", "``: no trimming and no
de-duplication, so ``"A,B"`` is one category, ``""`` gives ``""`` and a
category named twice counts each review twice.

The mean stars per category is a mean over review-category pairs.  Reviews
are first reduced to ``(business_id, n_rated, sum_stars)``: the join and the
explode then handle one row per business instead of one per review, and the
business that holds a tenth of all reviews becomes a single partial row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import top_k, top_k_per_group

CATEGORY_SEPARATOR = ", "


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per category piece: ``business_id, position (1-based), category``."""
    pieces = F.split(F.col("categories"), CATEGORY_SEPARATOR, -1)
    return (
        businesses.where(F.col("categories").isNotNull())
        .select("business_id", F.posexplode(pieces).alias("pos", "category"))
        .select("business_id", (F.col("pos") + 1).cast("int").alias("position"), "category")
    )


def review_business_join(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each review's stars beside its business's categories string (inner join).

    Row-level output: the hot business's reviews meet one business row, which
    adaptive execution splits as a skewed partition of the sort-merge join.
    """
    b = businesses.where(F.col("categories").isNotNull()).select("business_id", "categories")
    return reviews.select("business_id", "stars").join(b, "business_id", "inner").select(
        "business_id", "categories", "stars"
    )


def _rated_per_business(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count("*").alias("n_rated"), F.sum("stars").alias("sum_stars"))
    )


def _rated_per_category(reviews: DataFrame, businesses: DataFrame, extra: list[str]) -> DataFrame:
    """``business_id, *extra, category, n_rated, sum_stars``, one row per piece."""
    rated = _rated_per_business(reviews)
    pieces = F.split(F.col("categories"), CATEGORY_SEPARATOR, -1)
    cats = businesses.where(F.col("categories").isNotNull()).select(
        "business_id", *extra, F.explode(pieces).alias("category")
    )
    return rated.join(cats, "business_id", "inner")


def category_avg_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per category: rated review-category pairs and their plain mean stars."""
    joined = _rated_per_category(reviews, businesses, [])
    return joined.groupBy("category").agg(
        F.sum("n_rated").alias("n_reviews"),
        (F.sum("sum_stars") / F.sum("n_rated")).alias("avg_stars"),
    )


def _category_order() -> list[Column]:
    return [F.desc("avg_stars"), F.asc("category")]


def top_categories(reviews: DataFrame, businesses: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` categories with the highest mean stars; ties by category name."""
    avg = category_avg_stars(reviews, businesses).select("category", "avg_stars")
    ranked = top_k(avg, _category_order(), n)
    return ranked.select(F.col("rank").cast("int"), "category", "avg_stars")


def top_categories_per_state(reviews: DataFrame, businesses: DataFrame, n: int = 10) -> DataFrame:
    """The top-categories ranking within each stored state value (null state skipped)."""
    joined = _rated_per_category(reviews, businesses.where(F.col("state").isNotNull()), ["state"])
    avg = joined.groupBy("state", "category").agg(
        (F.sum("sum_stars") / F.sum("n_rated")).alias("avg_stars")
    )
    ranked = top_k_per_group(avg, ["state"], _category_order(), n, salt_key="category")
    return ranked.select("state", F.col("rank").cast("int"), "category", "avg_stars")
