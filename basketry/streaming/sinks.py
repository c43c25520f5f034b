"""Exactly-once batch sinks for ``foreachBatch``.

Each micro-batch is written to its own folder ``<table>/batch_id=<n>`` in
overwrite mode.  A batch that is replayed after a failure (same id, same
input offsets) replaces its own folder, so no row is lost or written twice.

For running aggregates the batches hold the rows whose value changed in that
batch (update mode); :func:`latest_rows` gives the current value per key, the
row of the highest batch.  Every so many batches these values are written as a
snapshot, so reading them takes the last snapshot and the batches since then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.files import list_names, path_exists

BATCH_COLUMN = "batch_id"
# Batches from one snapshot of a running aggregate to the next.
SNAPSHOT_EVERY = 50


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH_COLUMN}={batch_id}"))


def numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The n of all entries ``<name>=<n>`` in ``folder``, rising."""
    return sorted(int(x.split("=", 1)[1]) for x in list_names(spark, folder) if x.startswith(f"{name}="))


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """The n of all tables ``upto=<n>`` in ``folder`` that were written to their end, rising."""
    return [n for n in numbers(spark, folder, "upto") if path_exists(spark, os.path.join(folder, f"upto={n}", "_SUCCESS"))]


def _snapshots(table: str) -> str:
    return table.rstrip("/") + "-snapshots"


def batch_writer(table: str, keys: list[str], every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function adding each batch to ``table``, with a snapshot per ``every`` batches."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
        if (batch_id + 1) % every == 0:
            current = latest_rows(read_batches(df.sparkSession, table), keys)
            current.write.mode("overwrite").parquet(os.path.join(_snapshots(table), f"upto={batch_id}"))

    return write


def read_batches(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The last snapshot of ``table`` and all later batches, with ``batch_id``; empty when none was written."""
    if not path_exists(spark, table):
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("int"))
    done = complete_versions(spark, _snapshots(table))
    if not done:
        return spark.read.parquet(table)
    base = spark.read.parquet(os.path.join(_snapshots(table), f"upto={done[-1]}")).withColumn(BATCH_COLUMN, F.lit(done[-1]))
    later = [os.path.join(table, f"{BATCH_COLUMN}={n}") for n in numbers(spark, table, BATCH_COLUMN) if n > done[-1]]
    return base.unionByName(spark.read.option("basePath", table).parquet(*later)) if later else base


def latest_rows(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch (the current running value)."""
    values = [c for c in batches.columns if c not in keys and c != BATCH_COLUMN]
    row = F.struct(*[F.col(c) for c in values])
    latest = batches.groupBy(*keys).agg(F.max_by(row, F.col(BATCH_COLUMN)).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])
