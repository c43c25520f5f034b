"""Learn from given ratings what a user would give a business.

The estimate is the mean rating, plus how much the business differs from it,
plus how much the user does.  Both differences are pulled towards zero, the
more the fewer ratings stand behind them; how strongly follows from how much
businesses (or users) differ compared with ratings of the same one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.session import stored

#: Users and businesses are fitted in turn so many times.
ROUNDS = 3
#: Even where nothing seems to differ, a difference never counts for less than this many further ratings.
STRONGEST = 1000.0


def user_business_ratings(reviews: DataFrame) -> DataFrame:
    """``user_id, business_id, value``: the mean of the stars one user gave one business, copies of a review left out."""
    rated = reviews.where("stars is not null and user_id is not null and business_id is not null")
    once = rated.select("review_id", "user_id", "business_id", "stars").dropDuplicates(["review_id"])
    return once.groupBy("user_id", "business_id").agg(F.avg("stars").alias("value"))


def _pull(groups: DataFrame) -> float:
    """Ratings that the prior weighs: the variance within groups over that between them.

    ``groups`` has the number ``n``, mean ``m`` and variance ``v`` of each group's values.
    """
    row = groups.agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum(F.col("n") * F.col("v")).alias("within"),
        (F.sum(F.col("n") * F.col("m") * F.col("m")) - F.sum(F.col("n") * F.col("m")) ** 2 / F.sum("n")).alias("between"),
    ).first()
    if row.n == row.k or row.k == 1:
        return STRONGEST
    within = row.within / (row.n - row.k)
    between = (row.between - (row.k - 1) * within) / (row.n - row.n2 / row.n)
    return min(STRONGEST, within / between) if between > 0 else STRONGEST


def _differences(left: DataFrame, key: str, name: str) -> DataFrame:
    """How much the ``left`` over part of the ratings differs by ``key``."""
    groups = stored(left.groupBy(key).agg(F.count("*").alias("n"), F.avg("left").alias("m"), F.var_pop("left").alias("v")), f"{name}-groups")
    return groups.select(key, (F.col("m") * F.col("n") / (F.col("n") + F.lit(_pull(groups)))).alias(name))


def predicted_ratings(learned: DataFrame, asked: DataFrame) -> DataFrame:
    """``asked`` (``user_id, business_id``, ...) with the ``prediction`` learned from ``learned``.

    A user or business without ratings has no difference.  Predictions stay
    within the range of the learned values; without any there are no rows.
    """
    learned = stored(learned.select("user_id", "business_id", "value"), "ratings")
    low, high, mean = learned.agg(F.min("value"), F.max("value"), F.avg("value")).first()
    if mean is None:
        return asked.withColumn("prediction", F.lit(0.0)).limit(0)
    users = learned.select("user_id").distinct().withColumn("user", F.lit(0.0))
    for _ in range(ROUNDS):
        without = learned.join(broadcast_if_small(users), "user_id").withColumn("left", F.col("value") - mean - F.col("user"))
        businesses = _differences(without, "business_id", "business")
        without = learned.join(broadcast_if_small(businesses), "business_id").withColumn("left", F.col("value") - mean - F.col("business"))
        users = _differences(without, "user_id", "user")
    known = asked.join(broadcast_if_small(businesses), "business_id", "left").join(broadcast_if_small(users), "user_id", "left")
    estimate = F.lit(mean) + F.coalesce("business", F.lit(0.0)) + F.coalesce("user", F.lit(0.0))
    return known.select(*asked.columns, F.greatest(F.lit(low), F.least(F.lit(high), estimate)).alias("prediction"))
