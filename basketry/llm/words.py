"""Words as runs of characters other than ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def without_white(text: Column) -> Column:
    return F.translate(text, WHITE, "")


def small_batches(docs: DataFrame, rows: int = 1000) -> None:
    """Send whole texts to Python workers in batches of at most ``rows``, from now on in this session."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def split_bucket(doc_id: Column, n: int) -> Column:
    """A document's fixed part out of ``n``, from its id as text: 0 to n-1."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


@contextmanager
def byte_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Jobs run inside send texts to Python workers in batches of about ``size`` bytes."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)
