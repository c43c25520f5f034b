"""Near duplicates by SimHash fingerprints and vantage-point search."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.session import stored

SHINGLE, DISTANCE = 3, 3
#: Most fingerprints searched at once; larger shards are dealt out as pairs of parts.
SHARD = 4096
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, size: int = SHINGLE) -> int:
    """Majority vote of the XXH64 bits (seed 42) of the word shingles, as a signed 64-bit number."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - size + 1)
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts, stops)], ">u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(hashes[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(ones * 2 > n).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE) -> DataFrame:
    """``id, fingerprint`` for every row; texts without words have fingerprint 0."""
    @F.pandas_udf("long")
    def marks(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, size) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), marks(text_col).alias("fingerprint"))


def near_links(prints: np.ndarray, most: int = DISTANCE) -> list[tuple[int, int]]:
    """Places of linked fingerprints: a forest that joins all within ``most`` bits of each other.

    Fingerprints lie in shells by their distance from a vantage point.  By the
    triangle inequality a neighbour is at most ``most`` shells away, so each
    search reads only the shells that its ball overlaps, and what one search
    has reached is not reached again.
    """
    shell = np.bitwise_count(prints ^ prints[0])
    order = np.argsort(shell, kind="stable")
    near, far = np.searchsorted(shell[order], np.arange(65)), np.searchsorted(shell[order], np.arange(65), "right")
    left, links = np.ones(len(prints), bool), []
    for root in range(len(prints)):
        queue = [root] if left[root] else []
        left[root] = False
        while queue:
            x = queue.pop()
            d = int(shell[x])
            ball = order[near[max(0, d - most)]: far[min(64, d + most)]]
            ball = ball[left[ball]]
            found = ball[np.bitwise_count(prints[ball] ^ prints[x]) <= most].tolist()
            left[found] = False
            links += [(x, y) for y in found]
            queue += found
    return links


def duplicate_groups(prints: DataFrame, most: int = DISTANCE) -> DataFrame:
    """``id, fingerprint, component``: the smallest id reachable over links of at most ``most`` bits.

    ``prints`` is stored output of `fingerprints`.  Equal fingerprints are
    reduced to their smallest id first.  The others are sharded so that the
    search stays exact: cut into ``most + 2`` blocks, two linked fingerprints
    agree on some two blocks.  On those blocks their distance is 0, so the
    triangle bound leaves one branch, the shard with the same bits.  Shards
    return forests, not pairs, and large shards are dealt out in parts that
    meet pairwise.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    edges = np.linspace(0, 64, most + 3).astype(int)
    masks = [sum((1 << int(b)) - (1 << int(a)) for a, b in pair) for pair in combinations(list(zip(edges, edges[1:])), 2)]
    signed = lambda m: m - (1 << 64) if m >= 1 << 63 else m
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("bits")) for i, m in enumerate(masks)])
    sharded = distinct.select("id", "fingerprint", F.explode(keys).alias("k")).select("id", "fingerprint", "k.*")
    large = sharded.groupBy("mask", "bits").count().where(F.col("count") > SHARD).select("mask", "bits", F.ceil(F.col("count") / SHARD).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    dealt = sharded.join(large, ["mask", "bits"], "left").na.fill(1, ["parts"]).withColumn("own", own)
    meet = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(F.least("own", j).alias("p"), F.greatest("own", j).alias("q")))
    shards = (
        dealt.withColumn("m", F.explode(meet)).groupBy("mask", "bits", "m")
        .agg(F.collect_list("id").alias("ids"), F.collect_list("fingerprint").alias("prints")).where(F.size("ids") > 1)
    )

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def search(ids: pd.Series, marks: pd.Series) -> pd.Series:
        return pd.Series([[(i[x], i[y]) for x, y in near_links(np.asarray(m).astype(np.uint64), most)] for i, m in zip(ids, marks)])

    links = shards.select(F.explode(search("ids", "prints")).alias("l")).select("l.a", "l.b")
    groups = connected_components(links)
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component")
