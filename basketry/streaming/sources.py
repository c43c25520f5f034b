"""Streaming reads of the platform's tables.

A table is ``<folder>/<name>.parquet``: a folder of part files on a cluster,
or one file.  A folder is streamed as it is; a single file is streamed through
its parent folder with a file-name filter.  The schema is taken from the table
itself, so no inference runs per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
