"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table, in bytes of its rows as JSON, that is shipped to every task.
BROADCAST_BYTES = 64 << 20


def table_size(df: DataFrame) -> tuple[int, int]:
    """Number of rows of ``df`` and the bytes of its longest row."""
    longest = F.max(F.octet_length(F.to_json(F.struct("*"))))
    n, most = df.agg(F.count("*"), F.coalesce(longest, F.lit(0))).first()
    return n, most


def broadcast_within(df: DataFrame, n_rows: int, longest: int) -> DataFrame:
    """Mark ``df`` for broadcast if ``n_rows`` rows of at most ``longest`` bytes stay within the bound.

    A larger table is returned as is; the join is then a shuffle join.
    """
    return F.broadcast(df) if n_rows * longest <= BROADCAST_BYTES else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if its measured size is within the bound."""
    return broadcast_within(df, *table_size(df))
