"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from every linked node: ``node, component``.

    Alternates two star contractions until nothing changes: every node hands
    its larger neighbours to its smallest one, then its smaller neighbours.
    Each round is two grouped minima and joins, never a graph or a component
    in one task, and rounds grow with the logarithm of the longest chain.
    Links to oneself and repeated links are harmless; null ends are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges, mark = _store(edges)
    while mark[0]:
        both = edges.union(edges.select("v", "u"))
        near = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(near, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        ).select("e.u", "e.v").where("u != v").distinct()
        edges, after = _store(small)
        if after == mark:
            break
        mark = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _store(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The written edges, and a fingerprint of their set that does not depend on order."""
    kept = stored(edges, "components")
    row = kept.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
    return kept, tuple(row)
