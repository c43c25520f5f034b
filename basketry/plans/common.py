"""Shared pieces of the jobs: output folders and materialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import reliable_checkpoint, run_folder


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    return output or run_folder(spark, name)


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint a result that is both written and returned, so it is computed once."""
    return reliable_checkpoint(df)


def write_split(checked: DataFrame, split, paths: tuple[str, str], selects=(None, None)) -> None:
    """Write the two tables that ``split(checked)`` gives, computing ``checked`` once.

    ``checked`` (rows tagged good or bad) is cached while both tables are
    written, so the parse or validation behind it runs one time, not once per
    table.  ``selects`` optionally narrows each table's columns.
    """
    checked.persist()
    try:
        for df, path, cols in zip(split(checked), paths, selects):
            (df.select(*cols) if cols else df).write.parquet(path)
    finally:
        checked.unpersist()
