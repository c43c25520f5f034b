"""Every version of each review, from the review table and the lines that changed it.

The log holds one row per version event: the review as first stored, or a
changed line with its ``line_no``.  It is only appended to, so a job that
breaks off leaves the earlier log as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.upsert import REVIEW_TABLE_COLUMNS


def first_versions(reviews: DataFrame) -> DataFrame:
    """Log rows of the stored reviews, one per ``review_id``."""
    return reviews.select(*REVIEW_TABLE_COLUMNS).dropDuplicates(["review_id"]).withColumn("line_no", F.lit(None).cast("long"))


def changes(lines: DataFrame) -> DataFrame:
    """Log rows of parsed lines.  Of those with one review and date the earliest arrival counts, then the smallest line."""
    lines = lines.withColumnRenamed("arrived_at", "loaded_at").select(*REVIEW_TABLE_COLUMNS, "line_no")
    return _one_per_date(lines)


def _one_per_date(log: DataFrame) -> DataFrame:
    row = F.struct(*[c for c in log.columns if c not in ("review_id", "date")])
    best = log.groupBy("review_id", "date").agg(F.min_by(row, F.struct("loaded_at", "line_no")).alias("r"))
    return best.select("review_id", "date", "r.*").select(*log.columns)


def unseen(new: DataFrame, log: DataFrame) -> DataFrame:
    """The changes in ``new`` that the log doesn't hold yet."""
    return new.join(log.where("line_no is not null").select("review_id", "line_no"), ["review_id", "line_no"], "left_anti").select(*new.columns)


def versions(log: DataFrame) -> DataFrame:
    """The log as a history: ``version`` counts from 1 in each review, ``valid_to`` is the date of the next version.

    The stored review comes first whatever its date, then changes by date.
    Versions are numbered without their texts, which join them afterwards, so
    a review edited very often sorts dates alone.
    """
    log = log.where("line_no is null").unionByName(_one_per_date(log.where("line_no is not null")))
    order = Window.partitionBy("review_id").orderBy(F.col("line_no").isNotNull(), "date")
    line = F.coalesce("line_no", F.lit(-1)).alias("line")
    numbered = log.select("review_id", line, F.row_number().over(order).alias("version"), F.lead("date").over(order).alias("valid_to"))
    rows = log.select(*REVIEW_TABLE_COLUMNS, line).join(numbered, ["review_id", "line"])
    return rows.select("review_id", "version", *REVIEW_TABLE_COLUMNS[1:], "valid_to")
