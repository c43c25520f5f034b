"""Frequent ordered sequences: items that many people take up one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.session import stored


def frequent_sequences(visits: DataFrame, threshold: int) -> DataFrame:
    """``sequence, length, support`` for every ordered list of items that ``threshold`` people follow.

    ``visits`` holds ``person, item, at``.  A person follows a sequence by
    visiting its items at strictly rising times, with anything in between;
    an item may come twice.

    Sequences grow by one item a level.  For each person who follows one, only
    the earliest time at which it can end is kept: what can follow any way of
    going through it can follow that one.  A longer sequence is counted only
    if it is frequent without its first item too.
    """
    span = visits.groupBy("person", "item").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    level = stored(
        span.groupBy("item").agg(F.count("*").alias("support")).where(F.col("support") >= threshold)
        .select(F.array("item").alias("sequence"), "support"), "sequences",
    )
    common = broadcast_if_small(level.select(F.col("sequence")[0].alias("item")))
    span = stored(span.join(common, "item", "left_semi"), "visit-spans")
    times = stored(visits.select("person", "item", "at").distinct().join(common, "item", "left_semi"), "visit-times")
    ends = span.select("person", F.array("item").alias("sequence"), F.col("first").alias("end"))
    found, length = level, 1
    while not level.isEmpty():
        length += 1
        longer = ends.join(span.select("person", "item", "last"), "person").where("last > end").select(
            "person", F.concat("sequence", F.array("item")).alias("sequence"), "item", "end"
        )
        known = broadcast_if_small(level.select(F.col("sequence").alias("tail")))
        longer = stored(longer.join(known, F.slice("sequence", 2, length) == F.col("tail"), "left_semi"), "longer-sequences")
        counts = longer.groupBy("sequence").agg(F.count("*").alias("support"))
        level = stored(counts.where(F.col("support") >= threshold), "sequences")
        found = found.unionByName(level)
        going = longer.join(broadcast_if_small(level.select("sequence")), "sequence", "left_semi")
        ends = going.join(times, ["person", "item"]).where("at > end").groupBy("person", "sequence").agg(F.min("at").alias("end"))
    return found.select("sequence", F.size("sequence").cast("int").alias("length"), "support")
