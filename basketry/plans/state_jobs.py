"""The state extract: user-business pairs of reviews of businesses in one state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.common import output_folder
from basketry.sources import tables
from basketry.sources.files import read_pairs_csv as _read_pairs_csv
from basketry.sources.files import write_single_csv

PAIRS_FILE = "user_business.csv"


def state_pairs(reviews: DataFrame, businesses: DataFrame, state: str = "NV") -> DataFrame:
    """One ``user_id, business_id`` row per review of a business whose state equals ``state``.

    The state filter runs on the business table before the join, so only that
    state's business ids meet the reviews.
    """
    in_state = businesses.where(F.col("state") == state).select("business_id")
    return reviews.select("user_id", "business_id").join(in_state, "business_id", "inner").select(
        "user_id", "business_id"
    )


def _pairs(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    return state_pairs(
        tables.reviews(spark, tables_dir, "user_id", "business_id"),
        tables.businesses(spark, tables_dir, "business_id", "state"),
        state,
    )


def write_state_pairs(spark: SparkSession, tables_dir: str, state: str, folder: str) -> str:
    """Write the state's pairs as ``user_business.csv``, replacing an earlier one; return its path."""
    return write_single_csv(_pairs(spark, tables_dir, state), folder, PAIRS_FILE)


def state_user_business_pairs(
    spark: SparkSession, tables_dir: str, state: str = "NV", output: str | None = None
) -> DataFrame:
    """Write the state's pairs as one headed CSV file ``user_business.csv``; return the rows written."""
    path = write_state_pairs(spark, tables_dir, state, output_folder(spark, output, "state-pairs"))
    return spark.read.schema("user_id string, business_id string").csv(path, header=True)


def read_pairs_csv(spark: SparkSession, tables_dir: str, state: str = "NV", output: str | None = None) -> DataFrame:
    """Round trip: write the state extract as CSV, then read it back dropping header lines."""
    path = write_state_pairs(spark, tables_dir, state, output_folder(spark, output, "state-pairs-roundtrip"))
    return _read_pairs_csv(spark, path)


def state_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored state value: joined review pairs and distinct user-business pairs."""
    rv = tables.reviews(spark, tables_dir, "user_id", "business_id")
    bz = tables.businesses(spark, tables_dir, "business_id", "state")
    joined = rv.join(bz, "business_id", "inner")
    return joined.groupBy("state").agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct("user_id", "business_id").alias("n_distinct_pairs"),
    )


# Each result stated in SQL (DuckDB, tables as views under their names), for the tests.

STATE_USER_BUSINESS_PAIRS_SQL = """
SELECT r.user_id, r.business_id FROM review_rows r JOIN business_rows b ON r.business_id = b.business_id
WHERE b.state = 'NV'
"""

READ_PAIRS_CSV_SQL = STATE_USER_BUSINESS_PAIRS_SQL

STATE_PAIR_COUNTS_SQL = """
SELECT b.state, count(*)::BIGINT AS n_pairs, count(DISTINCT (r.user_id, r.business_id))::BIGINT AS n_distinct_pairs
FROM review_rows r JOIN business_rows b ON r.business_id = b.business_id GROUP BY b.state
"""
