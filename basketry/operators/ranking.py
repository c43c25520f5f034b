"""Exact top-k per group without sorting a whole group in one task.

A window ``partitionBy(group)`` sends every row of a group to one task.  For a
group with millions of distinct keys (every token of a year, say) that task
becomes the bottleneck.  Here the rows of each group are first spread over
``salt`` sub-groups by a hash of the row key; each sub-group keeps its own top
k, and a final window ranks at most ``salt * k`` rows per group.  The global
top k is always inside the union of the local ones, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    salt_key: str,
    salt: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (a total order)."""
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt)))
    local = Window.partitionBy(*group, "__salt").orderBy(*order)
    pre = salted.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    out = pre.drop("__salt", "__r").withColumn(rank_col, F.row_number().over(final))
    return out.where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: ``orderBy().limit()`` plans as TakeOrderedAndProject, which keeps
    k rows per task and merges them, then a rank over those k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
