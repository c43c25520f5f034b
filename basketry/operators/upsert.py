"""Merging new and edited reviews into the review table.

The winner among a review's change lines has the greatest date (compared as
strings), then the earliest arrival, then the smaller line number.  It is
picked with one grouped ``max_by`` whose key encodes that order, so a review
edited many times is reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REVIEW_TABLE_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date", "loaded_at",
]
_PAYLOAD = ["user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]


def as_utc(ts: Column) -> Column:
    """The instant at which a clock in UTC shows the given TIMESTAMP_NTZ, whatever the session time zone."""
    return F.to_timestamp_ltz(F.concat(ts.cast("string"), F.lit("Z")))


def version_key(date: Column, arrived_at: Column, line_no: Column) -> Column:
    """Greater is newer: date descending wins, then earliest arrival, then smaller line."""
    return F.struct(date.alias("d"), (-F.unix_micros(as_utc(arrived_at))).alias("a"), (-line_no).alias("l"))


def latest_versions(changes: DataFrame) -> DataFrame:
    """One winning change per review_id, with its order key kept as ``version``.

    ``changes`` has the parsed review columns plus ``arrived_at`` and ``line_no``.
    """
    key = version_key(F.col("date"), F.col("arrived_at"), F.col("line_no"))
    row = F.struct(*[F.col(c) for c in _PAYLOAD], F.col("arrived_at").alias("loaded_at"))
    best = changes.groupBy("review_id").agg(F.max_by(row, key).alias("row"), F.max(key).alias("version"))
    return best.select("review_id", "row.*", "version")


def apply_versions(base: DataFrame, winners: DataFrame) -> DataFrame:
    """Base rows (one per review_id) replaced or extended by the winners."""
    base_one = base.select(*REVIEW_TABLE_COLUMNS).dropDuplicates(["review_id"])
    w = winners.select(*REVIEW_TABLE_COLUMNS)
    kept = base_one.join(w.select("review_id"), "review_id", "left_anti")
    return kept.unionByName(w)


def upsert_reviews(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The merged review table: one row per review_id."""
    return apply_versions(base, latest_versions(changes))


def latest_lines(changes: DataFrame) -> DataFrame:
    """Per review_id, the winning change line itself, in the same columns.

    Reducing lines this way is associative: the winner over a union of batches
    is the winner over the batches' own winners, so a stream can keep only
    each batch's winners.
    """
    key = version_key(F.col("date"), F.col("arrived_at"), F.col("line_no"))
    cols = changes.columns
    row = F.struct(*[F.col(c) for c in cols if c != "review_id"])
    best = changes.groupBy("review_id").agg(F.max_by(row, key).alias("row"))
    return best.select("review_id", "row.*").select(*cols)
