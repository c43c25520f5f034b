"""Review statistics over ``review_rows``.

All counts take the rows as given: repeated rows count each time unless a
statistic asks for distinct values.  Every aggregate here is a plain
``groupBy`` so Spark combines map-side before the shuffle; a hot business or
user therefore costs one partial row per task, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import year_of


def distinct_business_count(reviews: DataFrame) -> DataFrame:
    """Statistic A: number of distinct business_id values (exact)."""
    return reviews.agg(F.count_distinct("business_id").alias("n_businesses"))


def user_review_counts(reviews: DataFrame) -> DataFrame:
    """Per user: review rows and distinct businesses.

    Spark plans the distinct count as an aggregate on (user, business) first,
    so a heavy user's rows are spread by business before the final count.
    """
    return reviews.groupBy("user_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
    )


def active_user_count(reviews: DataFrame, m: int = 10) -> DataFrame:
    """Statistic B: users with strictly more than ``m`` review rows."""
    per_user = reviews.groupBy("user_id").agg(F.count("*").alias("n"))
    return per_user.agg(F.count_if(F.col("n") > m).alias("n_users"))


def active_users(reviews: DataFrame, m: int = 10) -> DataFrame:
    """The users behind statistic B, with their row counts."""
    per_user = reviews.groupBy("user_id").agg(F.count("*").alias("n_reviews"))
    return per_user.where(F.col("n_reviews") > m)


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Statistic C: rows per year, ranked by count descending then year descending.

    The ranking window has no partition key, but it runs over one row per
    year (a few dozen rows), after the aggregate.
    """
    counts = (
        reviews.where(F.col("date").isNotNull())
        .groupBy(year_of("date").alias("year"))
        .agg(F.count("*").alias("n_reviews"))
    )
    w = Window.orderBy(F.desc("n_reviews"), F.desc("year"))
    return counts.select(F.row_number().over(w).alias("rank"), "year", "n_reviews")


def star_review_count(reviews: DataFrame, s: float = 2) -> DataFrame:
    """Statistic D: rows whose stars equal ``s`` numerically; null never matches."""
    return reviews.agg(F.count_if(F.col("stars") == F.lit(float(s))).alias("n_reviews"))


def star_histogram(reviews: DataFrame) -> DataFrame:
    """Row count at every stars value, with one row for null stars if any."""
    return reviews.groupBy("stars").agg(F.count("*").alias("n_reviews"))


def users_over_n_businesses(reviews: DataFrame, n: int = 10) -> DataFrame:
    """Users with strictly more than ``n`` distinct businesses."""
    counts = reviews.groupBy("user_id").agg(F.count_distinct("business_id").alias("n_businesses"))
    return counts.where(F.col("n_businesses") > n)


def distinct_user_business_pairs(reviews: DataFrame) -> DataFrame:
    return reviews.select("user_id", "business_id").distinct()


def business_review_stats(reviews: DataFrame) -> DataFrame:
    """Per business: rows, distinct users, rated rows, star sum and mean."""
    return reviews.groupBy("business_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_distinct("user_id").alias("n_users"),
        F.count("stars").alias("n_rated"),
        F.sum("stars").alias("sum_stars"),
        F.avg("stars").alias("avg_stars"),
    )


def yearly_active_users(reviews: DataFrame, m: int = 10) -> DataFrame:
    """Per year: users with more than ``m`` rows in that year, and the year's rows."""
    per_user = (
        reviews.where(F.col("date").isNotNull())
        .groupBy(year_of("date").alias("year"), "user_id")
        .agg(F.count("*").alias("n"))
    )
    return per_user.groupBy("year").agg(
        F.count_if(F.col("n") > m).alias("n_users"),
        F.sum("n").alias("n_reviews"),
    )


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per distinct review row (copies are equal in every column)."""
    return reviews.dropDuplicates()


def orphan_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses named by reviews but absent from the business list, with row counts.

    Reviews are counted per business first, so the anti-join sees one row per
    business rather than every review of the hot business.
    """
    counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    known = businesses.select("business_id")
    return counts.join(known, "business_id", "left_anti")


def _review_failures() -> list[tuple[str, F.Column]]:
    stars = F.col("stars")
    whole_star = stars.isin(1.0, 2.0, 3.0, 4.0, 5.0)
    date_ok = F.substring("date", 1, 4).rlike("^[0-9]{4}$")
    return [
        ("stars", stars.isNull() | ~whole_star),
        ("date", F.col("date").isNull() | ~F.coalesce(date_ok, F.lit(False))),
        ("text", F.col("text").isNull()),
    ]


def validate_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into clean rows and a quarantine of distinct review_ids.

    Rules in order: ``stars`` (null or not a whole 1 to 5), ``date`` (null or no
    four-digit year prefix), ``text`` (null; empty text passes).  Returns
    ``(clean, quarantine)``; the quarantine has ``review_id, reasons``.
    """
    return split_checked_reviews(check_reviews(reviews))


def check_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with ``reasons``, the names of the rules each one breaks, in rule order."""
    reasons = F.filter(
        F.array(*[F.when(test, F.lit(name)) for name, test in _review_failures()]),
        lambda x: x.isNotNull(),
    )
    return reviews.withColumn("reasons", reasons)


def split_checked_reviews(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)`` from checked reviews; see :func:`validate_reviews`."""
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    bad = checked.where(F.size("reasons") > 0).select("review_id", "reasons").dropDuplicates(["review_id"])
    return clean, bad
