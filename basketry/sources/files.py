"""File sinks and sources: headed CSV, JSON reports, header-dropping CSV reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.session import hadoop_fs


def _replace(spark: SparkSession, source, target) -> None:
    """Rename a file, over an existing one if there is one."""
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, target, how)


def swap_folder(spark: SparkSession, new: str, target: str) -> str:
    """Put the folder ``new`` in the place of ``target``, and return where the earlier one now stands.

    Only names change.  The earlier folder stays beside the new one until its
    owner removes it, and takes its old name again if the new one can't.
    """
    fs, place, jvm = hadoop_fs(spark, target)
    path = jvm.org.apache.hadoop.fs.Path
    before = f"{target.rstrip('/')}.before-{uuid.uuid4().hex[:12]}"
    if not fs.rename(place, path(before)):
        raise OSError(f"cannot rename {target}")
    if not fs.rename(path(new), place):
        fs.rename(path(before), place)
        raise OSError(f"cannot rename {new} to {target}")
    spark.catalog.refreshByPath(target)
    return before


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write ``df`` as one headed CSV file ``<folder>/<file_name>``, replacing that of an earlier run.

    The upstream plan stays parallel: ``repartition(1)`` adds one shuffle into
    the single writing task instead of collapsing the whole plan (as
    ``coalesce(1)`` would).  The folder is created when missing.  The part file
    takes its name by one overwriting rename through the Hadoop file system,
    so a failed run leaves the earlier file as it was.
    """
    spark = df.sparkSession
    staging = folder.rstrip("/") + f"/_{file_name}.{uuid.uuid4().hex[:12]}.staging"
    fs, staging_path, jvm = hadoop_fs(spark, staging)
    target = jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + file_name)
    df.repartition(1).write.option("header", True).csv(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if parts:
        _replace(spark, parts[0], target)
    else:
        out = fs.create(target, True)
        out.write(bytearray((",".join(df.columns) + "\n").encode("utf-8")))
        out.close()
    fs.delete(staging_path, True)
    return target.toString()


def read_headed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with each file's first line removed wherever it recurs.

    The first line of a file is the first row of the split that starts at
    offset 0.  Every line equal to it (a header repeated inside the file) is
    dropped too.  Returns ``file, line``.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.input_file_name().alias("file"),
            F.input_file_block_start().alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    headers = (
        raw.where(F.col("block_start") == 0)
        .groupBy("file")
        .agg(F.min_by("line", "row_id").alias("header"))
    )
    # One row per file: lines stay where they are read.
    return (
        raw.join(broadcast_if_small(headers), "file", "left")
        .where(F.col("header").isNull() | (F.col("line") != F.col("header")))
        .select("file", "line")
    )


def read_pairs_csv(spark: SparkSession, path: str, first: str = "user_id", second: str = "business_id") -> DataFrame:
    """Read a headed CSV of pairs, dropping header lines; split on commas, no trimming."""
    lines = read_headed_lines(spark, path)
    fields = F.split(F.col("line"), ",", -1)
    return (
        lines.where(F.size(fields) >= 2)
        .select(fields.getItem(0).alias(first), fields.getItem(1).alias(second))
    )


def write_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as JSON lines, replacing what is at ``path`` (Spark's overwrite mode).

    One-row reports are written as one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p, _ = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it does not exist."""
    fs, p, _ = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]
