"""The day on which a business's ratings changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gains that differ by less than this part of the greatest count as equal, and smaller ones than this as none.
TIE = 1e-9


def rating_shifts(reviews: DataFrame, m: int) -> DataFrame:
    """``business_id, shift_day, n_before, n_after, mean_before, mean_after``: the sharpest split of each business's ratings.

    A split at a day parts the ratings into those before it and those from it
    on, at least ``m`` each.  Its gain is how much of the ratings' squared
    spread the two means explain.  The earliest of equal splits counts.
    Copies of a review, undated ones and stars outside 1 to 5 are ignored.

    Ratings are summed per business and day first, so the running sums of the
    busiest business pass over its days, not over its reviews.
    """
    rated = reviews.where("date is not null and stars between 1 and 5")
    once = rated.select("review_id", "business_id", F.substring("date", 1, 10).alias("day"), "stars").dropDuplicates(["review_id"])
    days = once.groupBy("business_id", "day").agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    whole = Window.partitionBy("business_id")
    past = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    splits = days.select(
        "business_id", "day", (F.sum("n").over(past) - F.col("n")).alias("n_before"), (F.sum("s").over(past) - F.col("s")).alias("s_before"),
        F.sum("n").over(whole).alias("n_all"), F.sum("s").over(whole).alias("s_all"),
    ).withColumn("n_after", F.col("n_all") - F.col("n_before")).where((F.col("n_before") >= m) & (F.col("n_before") > 0) & (F.col("n_after") >= m))
    splits = splits.withColumn("mean_before", F.col("s_before") / F.col("n_before"))
    splits = splits.withColumn("mean_after", (F.col("s_all") - F.col("s_before")) / F.col("n_after"))
    gain = F.col("n_before") * F.col("n_after") / F.col("n_all") * (F.col("mean_after") - F.col("mean_before")) ** 2
    best = splits.withColumn("gain", gain).withColumn("most", F.max("gain").over(whole))
    best = best.where((F.col("most") > TIE) & (F.col("gain") >= F.col("most") * (1 - TIE)))
    row = F.struct(F.col("day").alias("shift_day"), "n_before", "n_after", "mean_before", "mean_after")
    return best.groupBy("business_id").agg(F.min_by(row, "day").alias("r")).select("business_id", "r.*")
