"""Placement of rows into partitions, and the layout they end up with.

Placement by key uses the portable hash ``h(k) mod n``.  ``repartitionById``
puts each row in exactly the partition its id names, so the physical layout
equals the logical one and a later ``groupBy`` that includes the partition
column reuses that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import hash_bucket


def partition_by_key(reviews: DataFrame, n: int = 20, key: str = "user_id") -> DataFrame:
    """One row per distinct key with its partition ``h(key) mod n``."""
    return reviews.select(key).distinct().select(key, hash_bucket(key, n).cast("int").alias("partition"))


def place_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Physically place rows in partition ``h(key) mod n``; adds ``partition``."""
    placed = df.withColumn("partition", hash_bucket(key, n).cast("int"))
    return placed.repartitionById(n, F.col("partition"))


def _with_empty_partitions(counts: DataFrame, n: int, part_col: str = "partition") -> DataFrame:
    spark = counts.sparkSession
    ids = spark.range(n).select(F.col("id").cast("int").alias(part_col))
    return ids.join(F.broadcast(counts), part_col, "left").select(
        part_col, F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def layout_profile(df: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Rows in each physical partition of ``df``, empty partitions reported as 0.

    Reads the partition count from the plan (metadata only) and counts rows per
    ``spark_partition_id()``; both see the same materialised layout when ``df``
    is a checkpointed frame.
    """
    n = n_partitions if n_partitions is not None else df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count("*").alias("n_rows"))
    return _with_empty_partitions(counts, n)


def partition_profile(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Rows per partition of the distinct user-business pairs placed by user hash."""
    pairs = reviews.select("user_id", "business_id").distinct()
    counts = pairs.groupBy(hash_bucket("user_id", n).cast("int").alias("partition")).agg(F.count("*").alias("n_rows"))
    return _with_empty_partitions(counts, n)


def business_partition_skew(reviews: DataFrame, n: int = 20) -> DataFrame:
    """Rows per business-hash partition and each partition's share of all rows.

    Counted logically (a grouped count on the hash), which shows the load a
    ``repartition`` by business would produce without moving any review.
    """
    counts = reviews.groupBy(hash_bucket("business_id", n).cast("int").alias("partition")).agg(
        F.count("*").alias("n_rows")
    )
    full = _with_empty_partitions(counts, n)
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(0)))
    return full.withColumn("share", F.try_divide("n_rows", total))
