"""Reading raw text exports from files: review JSON drops, visit CSVs, JSON records.

The table-based readers work on line tables ``(line_no, file, line)``.  These
functions build such a table from files, so a folder of drops or exports runs
through exactly the same parsers.

Lines are split on ``\\n`` only (a ``\\r`` stays in its line, as in the line
tables).  ``line_no`` orders the lines of each file without a per-file sort:
within one input split the rows keep their order, so a line's number is the
split's start offset plus its index in the split.  Every line takes at least
one byte, so the numbers grow strictly through the file, and the first line
of a file (split offset 0, index 0) gets 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.sources import review_json, visits


def read_text_lines(spark: SparkSession, path: str, file_col: str = "file_name") -> DataFrame:
    """``line_no, <file_col>, line, modified_at`` for every line of the files at ``path``."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias(file_col),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy(file_col, "block_start").agg(F.min("row_id").alias("first_row"))
    lines = raw.join(broadcast_if_small(splits), [file_col, "block_start"])
    line_no = F.col("block_start") + F.col("row_id") - F.col("first_row")
    return lines.select(line_no.alias("line_no"), file_col, "line", "modified_at")


def read_review_json_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse review drops from JSON-lines files: ``(good, bad)`` as the table reader gives.

    A file's modification time stands for the arrival time of its lines.
    """
    lines = read_text_lines(spark, path, "source_file").withColumnRenamed("modified_at", "arrived_at")
    return review_json.parse_review_lines(lines)


def read_review_json_files_strict(spark: SparkSession, path: str) -> DataFrame:
    """Strict read of review drops: evaluating the result fails on the first bad line."""
    lines = read_text_lines(spark, path, "source_file").withColumnRenamed("modified_at", "arrived_at")
    return review_json.parse_review_lines_strict(lines)


def read_visit_files(spark: SparkSession, path: str) -> DataFrame:
    """Visits from CSV exports: each file's first line dropped, lines stripped and split."""
    return visits.read_visit_csv(read_text_lines(spark, path))


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines records with the schema inferred from the data (one sampling pass)."""
    return spark.read.json(path)
