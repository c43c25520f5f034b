"""Partitioning jobs: hash placement, layout profiles and partition reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import partitioning as P
from basketry.operators import reviews as R
from basketry.plans.common import materialise, output_folder
from basketry.sources import tables
from basketry.sources.files import write_json


def partition_by_key(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return P.partition_by_key(tables.reviews(spark, tables_dir, "user_id"), n)


def partition_profile(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return P.partition_profile(tables.reviews(spark, tables_dir, "user_id", "business_id"), n)


def business_partition_skew(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return P.business_partition_skew(tables.reviews(spark, tables_dir, "business_id"), n)


def _write_report(spark: SparkSession, result: DataFrame, layout: DataFrame, output: str | None, name: str) -> None:
    """Report: a summary document (n_partitions, n_items) and the result rows.

    The result rows are written as their own JSON lines beside the summary
    instead of inside one document, so no task holds the whole result.
    """
    out = output_folder(spark, output, name)
    summary = layout.agg(
        F.count("*").alias("n_partitions"),
        F.transform(F.array_sort(F.collect_list(F.struct("partition", "n_rows"))), lambda x: x["n_rows"]).alias(
            "n_items"
        ),
    )
    write_json(summary, os.path.join(out, "summary"), single_file=True)
    write_json(result, os.path.join(out, "result"))


def partition_report_default(
    spark: SparkSession, tables_dir: str, n: int = 10, output: str | None = None
) -> DataFrame:
    """Users over ``n`` distinct businesses and the layout Spark gives the result."""
    result = materialise(R.users_over_n_businesses(tables.reviews(spark, tables_dir, "user_id", "business_id"), n))
    layout = P.layout_profile(result)
    _write_report(spark, result, layout, output, "partition-report-default")
    return result


def partition_report_custom(
    spark: SparkSession, tables_dir: str, n: int = 10, n_partitions: int = 20, output: str | None = None
) -> DataFrame:
    """The same users, placed into ``n_partitions`` by user hash before counting.

    Distinct pairs are placed by ``repartitionById``; grouping by the partition
    and the user keeps that placement, so the count needs no further exchange.
    """
    pairs = tables.reviews(spark, tables_dir, "user_id", "business_id").distinct()
    placed = P.place_by_hash(pairs, "user_id", n_partitions)
    counts = placed.groupBy("partition", "user_id").agg(F.count("*").alias("n_businesses"))
    result = materialise(
        counts.where(F.col("n_businesses") > n).select("user_id", "n_businesses", "partition")
    )
    layout = P._with_empty_partitions(
        result.groupBy("partition").agg(F.count("*").alias("n_rows")), n_partitions
    )
    _write_report(spark, result, layout, output, "partition-report-custom")
    return result


# Each result stated in SQL (DuckDB, tables as views under their names), for the tests.

PORTABLE_HASH_SQL = "('0x' || substr(md5({}), 1, 8))::BIGINT"

PARTITION_BY_KEY_SQL = f"""
SELECT user_id, ({PORTABLE_HASH_SQL.format('user_id')} % 20)::INT AS partition
FROM (SELECT DISTINCT user_id FROM review_rows)
"""

PARTITION_PROFILE_SQL = f"""
SELECT p.range::INT AS partition, count(x.user_id)::BIGINT AS n_rows
FROM range(20) p LEFT JOIN (
  SELECT user_id, ({PORTABLE_HASH_SQL.format('user_id')} % 20) AS part
  FROM (SELECT DISTINCT user_id, business_id FROM review_rows)) x ON x.part = p.range
GROUP BY 1
"""

BUSINESS_PARTITION_SKEW_SQL = f"""
SELECT partition, n_rows, n_rows / sum(n_rows) OVER () AS share FROM (
  SELECT p.range::INT AS partition, count(x.business_id)::BIGINT AS n_rows
  FROM range(20) p LEFT JOIN (
    SELECT business_id, ({PORTABLE_HASH_SQL.format('business_id')} % 20) AS part FROM review_rows) x
  ON x.part = p.range GROUP BY 1)
"""

PARTITION_REPORT_DEFAULT_SQL = """
SELECT user_id, count(DISTINCT business_id)::BIGINT AS n_businesses
FROM review_rows GROUP BY user_id HAVING count(DISTINCT business_id) > 10
"""

PARTITION_REPORT_CUSTOM_SQL = f"""
SELECT user_id, count(DISTINCT business_id)::BIGINT AS n_businesses,
       ({PORTABLE_HASH_SQL.format('user_id')} % 20)::INT AS partition
FROM review_rows GROUP BY user_id HAVING count(DISTINCT business_id) > 10
"""
