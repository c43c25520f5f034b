"""Reading the platform's tables from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet``.  Readers select only the columns a
job needs, so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
    "text", "date", "loaded_at",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def reviews(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """review_rows, as given: repeated rows are kept."""
    return read_table(spark, folder, "review_rows", list(columns) or None)


def partner_reviews(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Reviews collected by partners, in the columns of review_rows."""
    return read_table(spark, folder, "partner_review_rows", list(columns) or None)


def businesses(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "business_rows", list(columns) or None)


def visit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "visit_lines", ["line_no", "file_name", "line"])


def review_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "review_json_lines", ["line_no", "source_file", "arrived_at", "line"])


def stopword_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopword_lines", ["line_no", "word"])
