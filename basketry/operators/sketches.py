"""Mergeable sketches for counts too large to compute exactly.

Distinct counts use the HyperLogLog sketch aggregate (``hll_sketch_agg``):
each task builds a fixed-size sketch for its share of a group and the
sketches merge after the shuffle, so a group with billions of rows costs no
more than a small one.  Small groups stay in the sketch's compact list mode.
With ``lg_k = 14`` the relative standard error is about 0.8 percent.

Heavy tokens are found with a Count-Min sketch kept as a DataFrame of
``(row, cell, n)``: every token adds one to one cell per row, and the cells
are summed map-side first, so the shuffle moves at most ``depth * width``
rows per task.  A token's estimate, the minimum over its cells, is never below
its true count and exceeds it by at most ``total / 1000`` with high
probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import reliable_checkpoint

HLL_LG_K = 14

# Count-Min layout for an additive error of total / 1000.
CM_EPSILON = 1e-3
CM_WIDTH = math.ceil(math.e / CM_EPSILON)
CM_DEPTH = 5


def approx_distinct(df: DataFrame, column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: the estimated number of distinct non-null values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def approx_distinct_by(df: DataFrame, key: str, column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per ``key``: the estimated number of distinct non-null values of ``column``."""
    sketch = F.hll_sketch_agg(F.col(column), lg_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("double").alias(alias))


def _cell(token: Column, row: int, width: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(row), token), F.lit(width))


def count_min_cells(tokens: DataFrame, column: str, width: int = CM_WIDTH, depth: int = CM_DEPTH) -> DataFrame:
    """The Count-Min table of ``column``: ``row, cell, n`` for the non-empty cells."""
    t = F.col(column)
    cells = F.array(*[F.struct(F.lit(r).alias("row"), _cell(t, r, width).alias("cell")) for r in range(depth)])
    return (
        tokens.select(F.explode(cells).alias("c"))
        .groupBy(F.col("c.row").alias("row"), F.col("c.cell").alias("cell"))
        .agg(F.count("*").alias("n"))
    )


def count_min_estimate(cells: list[tuple[int, int, int]], token: Column, width: int, depth: int) -> Column:
    """Column expression of a token's estimate, from the gathered table.

    The table has at most ``depth * width`` entries whatever the data size,
    so it is gathered once and inlined as one constant array.
    """
    flat = [0] * (depth * width)
    for r, c, n in cells:
        flat[r * width + c] = n
    table = F.from_json(F.lit("[" + ",".join(map(str, flat)) + "]"), "array<bigint>")
    lookups = [F.element_at(table, (F.lit(r * width) + _cell(token, r, width) + 1).cast("int")) for r in range(depth)]
    return F.least(*lookups) if depth > 1 else lookups[0]


def heavy_hitters(
    tokens: DataFrame, column: str, k: int, width: int = CM_WIDTH, depth: int = CM_DEPTH
) -> tuple[DataFrame, bool]:
    """The ``k`` most frequent values of ``column`` with their exact counts.

    Pass one builds the Count-Min table; pass two keeps only occurrences whose
    estimate reaches ``total / width * e`` (about total / 1000) and counts those
    exactly, so only heavy values reach the shuffle.  When the k-th largest
    exact count among them is at least that cut, no value below it is missing
    and the result is exact.  Returns ``(counts, certain)``; ``counts`` has
    ``column, n`` for the candidates, and when ``certain`` is False the caller
    must count exactly instead.
    """
    cells = count_min_cells(tokens, column, width, depth)
    gathered = [tuple(r) for r in cells.collect()]
    if len(gathered) > width * depth:
        raise AssertionError("count-min table larger than its layout")
    total = sum(n for r, _, n in gathered if r == 0)
    cut = max(1, math.ceil(total * math.e / width))
    est = count_min_estimate(gathered, F.col(column), width, depth)
    counts = reliable_checkpoint(tokens.where(est >= cut).groupBy(column).agg(F.count("*").alias("n")))
    top = counts.orderBy(F.desc("n"), F.asc(column)).limit(k).collect()
    certain = len(top) == k and top[-1]["n"] >= cut
    return counts, certain
