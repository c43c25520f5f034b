"""Stop-word lists.

Stop words are exact strings: no trimming and no case folding, so ``The`` never
matches the lower-cased token ``the`` and ``" i"`` keeps its space.  The list
is small and fixed in size; joins against it broadcast it once its row count
has been checked (see :func:`basketry.operators.joins.broadcast_if_small`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_stopwords(lines: DataFrame, column: str = "word") -> DataFrame:
    """One row per distinct stop word, verbatim."""
    return lines.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


def scan_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain-text word list, one word per line, verbatim."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").alias("word")).distinct()
