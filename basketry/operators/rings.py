"""Rings of users who keep reviewing the same businesses on the same days.

Two users meet at a business that both reviewed on one day.  They are linked
if they meet at ``m`` businesses or more, and these are at least half of all
that either of them reviewed.

* Users with the same reviews, by business and day, travel as one class with
  a weight, so a large ring that acts in step makes no pairs.
* The others meet only at their quietest businesses.  Linked users meet at half
  of their own businesses or more, so the quietest one where they meet is
  among the first ``size - need + 1`` of both.  A crowded one is in few of
  these prefixes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.session import stored


def _classes(visits: DataFrame, m: int) -> DataFrame:
    """``user_id, rep, size, dated``: the first user with the same visits, and the number of businesses, in all and with a day."""
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "business_id", "day", F.col("day").isNull())).alias(f"h{k}") for k in (1, 2)]
    users = visits.groupBy("user_id").agg(
        *marks, F.count_distinct("business_id").alias("size"), F.count_distinct(F.when(F.col("day").isNotNull(), F.col("business_id"))).alias("dated")
    ).where(F.col("dated") >= m)
    reps = users.groupBy("h1", "h2", "size", "dated").agg(F.min("user_id").alias("rep"), F.count("*").alias("weight"))
    return users.join(reps, ["h1", "h2", "size", "dated"]).select("user_id", "rep", "weight", "size", "dated")


def _enough(met: Column, union: Column, m: int) -> Column:
    return (met >= m) & (2 * met >= union)


def _candidates(visits: DataFrame, m: int) -> DataFrame:
    """Pairs ``a < b`` of ``rep`` that meet at a business in the prefix of both and whose sizes allow a link."""
    crowd = visits.where("day is not null").groupBy("business_id", "day").agg(F.count("*").alias("n"))
    crowd = crowd.groupBy("business_id").agg(F.sum(F.col("n").cast("double") ** 2).alias("crowd"))
    places = visits.where("day is not null").select("rep", "size", "business_id").distinct().join(crowd, "business_id")
    need = F.greatest(F.lit(m), F.ceil(F.col("size") / 2))
    place = F.row_number().over(Window.partitionBy("rep").orderBy("crowd", "business_id"))
    prefix = places.withColumn("place", place).where(F.col("place") <= F.col("size") - need + 1).select("rep", "business_id")
    met = visits.where("day is not null").join(prefix, ["rep", "business_id"], "left_semi")
    a, b = (met.select("business_id", "day", F.col("rep").alias(x), F.col("size").alias(f"{x}_size")) for x in "ab")
    pairs = a.join(b, ["business_id", "day"]).where("a < b and a_size <= 2 * b_size and b_size <= 2 * a_size")
    return pairs.select("a", "b", "a_size", "b_size").distinct()


def _links(visits: DataFrame, m: int) -> DataFrame:
    pairs = stored(_candidates(visits, m), "ring-candidates")
    a, b = (visits.select(F.col("rep").alias(x), "business_id", F.col("day").alias(f"{x}_day")) for x in "ab")
    both = pairs.join(a.where("a_day is not null"), "a").join(b.withColumnRenamed("b_day", "a_day"), ["b", "business_id", "a_day"])
    met = both.groupBy("a", "b", "a_size", "b_size").agg(F.count_distinct("business_id").alias("met")).where(F.col("met") >= m)
    # What they share on whatever day only makes the union smaller.
    places = visits.select("rep", "business_id").distinct()
    shared = met.join(places.withColumnRenamed("rep", "a"), "a").join(places.withColumnRenamed("rep", "b"), ["b", "business_id"])
    shared = shared.groupBy("a", "b", "a_size", "b_size", "met").agg(F.count("*").alias("shared"))
    return shared.where(_enough(F.col("met"), F.col("a_size") + F.col("b_size") - F.col("shared"), m)).select("a", "b")


def review_rings(reviews: DataFrame, m: int) -> DataFrame:
    """``user_id, ring_id, ring_size, n_links`` of every user with a link.

    A ring holds all users that chains of links connect and bears the smallest
    id among them; ``n_links`` counts direct links.  The day is the first ten
    characters of the date; an undated review counts as a business, not as a
    meeting.  Repeated rows change nothing.
    """
    visits = stored(reviews.select("user_id", "business_id", F.substring("date", 1, 10).alias("day")).distinct(), "ring-visits")
    users = stored(_classes(visits, m), "ring-users")
    reps = users.where("user_id = rep")
    links = stored(_links(visits.join(reps.select("user_id", "rep", "size"), "user_id").drop("user_id"), m), "ring-links")
    # Users of one class meet wherever they have a day.
    within = F.when((F.col("weight") > 1) & _enough(F.col("dated"), F.col("size"), m), F.col("weight") - 1).otherwise(0)
    ends = links.union(links.select("b", "a")).toDF("rep", "other")
    others = ends.join(reps.select(F.col("rep").alias("other"), F.col("weight").alias("w")), "other").groupBy("rep").agg(F.sum("w").alias("w"))
    linked = reps.join(others, "rep", "left").select("rep", "weight", (F.coalesce("w", F.lit(0)) + within).alias("n_links")).where("n_links > 0")
    parts = connected_components(links).withColumnRenamed("node", "rep")
    linked = linked.join(parts, "rep", "left").select("rep", "weight", "n_links", F.coalesce("component", "rep").alias("ring_id"))
    sizes = linked.groupBy("ring_id").agg(F.sum("weight").alias("ring_size"))
    return users.select("user_id", "rep").join(linked.join(sizes, "ring_id"), "rep").select("user_id", "ring_id", "ring_size", "n_links")
