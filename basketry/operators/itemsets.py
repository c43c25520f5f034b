"""Frequent-itemset mining: A-Priori, PCY and SON as distributed joins.

Inputs are basket items ``(grp, basket_id, item)`` (see
:mod:`basketry.operators.baskets`) and a small thresholds table
``(grp, threshold)``.  ``grp`` is whatever splits baskets into independent
runs: the SON chunk, a year, or a single group 0.  Every level is keyed by
``grp``, so all chunks (or all years) are mined by the same Spark jobs.

Items are counted over all baskets by grouped counts.  Larger itemsets are
found by their start: the rarest item of each, or more items where one start
has very many rows.  The baskets that hold a start, each with its more frequent
items, meet in one task, which joins itemsets that differ in their last item,
level by level (`basketry.operators.extensions`).  So the
occurrences of pairs and larger itemsets, which can outnumber the input by
far, are never written.  With the rarest item first, a popular item starts
only itemsets of still more popular ones.

Itemsets are sorted ``array<string>``; strings compare by code point.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.hashing import hash_bucket
from basketry.operators.extensions import grown_itemsets, held_itemsets, packed_itemsets
from basketry.operators.joins import broadcast_within, table_size
from basketry.session import reliable_checkpoint, stored

#: Most rows of baskets that one task searches for the itemsets that begin alike.
START_ROWS = 4_000_000
#: Most candidates, and most baskets, that one task compares.
TOGETHER = 500_000
#: Fewest baskets of a sample that tell of an itemset: all subsets of what two or three have in common can be too many.
LEAST_SAMPLED = 5


def _persist(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a level into the shared checkpoint folder."""
    return reliable_checkpoint(df)


def thresholds_table(items: DataFrame, t: int) -> DataFrame:
    """The same absolute threshold ``t`` for every group present."""
    return items.select("grp").distinct().withColumn("threshold", F.lit(int(t)).cast("bigint"))


def chunk_thresholds(items: DataFrame, t: int, n_chunks: int) -> DataFrame:
    """SON thresholds ``ceil(t * n_c / N)`` for chunks 0..n_chunks-1 (0 when N is 0).

    ``items`` must carry the chunk in ``grp``.  Empty chunks are listed too.
    """
    spark = items.sparkSession
    per = items.groupBy("grp").agg(F.count_distinct("basket_id").alias("n_baskets"))
    chunks = spark.range(n_chunks).select(F.col("id").cast("int").alias("chunk"))
    rows = chunks.join(F.broadcast(per), chunks.chunk == per.grp, "left").select(
        "chunk", F.coalesce("n_baskets", F.lit(0)).cast("bigint").alias("n_baskets")
    )
    n_total = F.sum("n_baskets").over(_whole())
    return rows.select(
        "chunk",
        "n_baskets",
        n_total.cast("bigint").alias("n_total"),
    ).withColumn(
        "threshold",
        F.when(F.col("n_total") == 0, F.lit(0)).otherwise(
            F.expr(f"({int(t)} * n_baskets + n_total - 1) div n_total")
        ).cast("bigint"),
    )


def _whole() -> Window:
    """A window over the whole (tiny, one row per chunk) table."""
    return Window.partitionBy(F.lit(0))


def _reaching(rows: DataFrame, key: str, thresholds: DataFrame, part: Column | None = None) -> DataFrame:
    """``grp, key, support``: the keys counted in at least their group's threshold of ``rows``.

    With ``part``, an expression that splits a group's baskets, ``thresholds``
    names parts instead of groups: a key stays if any part reaches its own
    threshold, and ``support`` is the sum over all parts.
    """
    th = F.broadcast(thresholds.select(F.col("grp").alias("_part"), "threshold"))
    reached = F.col("support") >= F.col("threshold")
    if part is None:
        counts = rows.groupBy("grp", key).agg(F.count("*").alias("support"))
        return counts.join(th, F.col("grp") == F.col("_part")).where(reached).select("grp", key, "support")
    counts = rows.groupBy("grp", key, part.alias("_part")).agg(F.count("*").alias("support"))
    sums = counts.join(th, "_part").groupBy("grp", key).agg(F.sum("support").alias("support"), F.max(reached).alias("_reached"))
    return sums.where("_reached").select("grp", key, "support")


def frequent_items(items: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Single items held by at least their group's threshold of baskets."""
    return _reaching(items, "item", thresholds)


def pairs_of(items: DataFrame) -> DataFrame:
    """Every two-item combination of each basket: ``grp, basket_id, a, b`` with a < b."""
    x = items.select("grp", "basket_id", F.col("item").alias("a"))
    y = items.select("grp", "basket_id", F.col("item").alias("b"))
    return x.join(y, ["grp", "basket_id"]).where(F.col("a") < F.col("b"))


def pair_bucket(a: str = "a", b: str = "b", n_buckets: int = 30_000_000) -> F.Column:
    """PCY bucket of a pair: ``h(a || ',' || b) mod n_buckets``."""
    return hash_bucket(F.concat_ws(",", F.col(a), F.col(b)), n_buckets)


def pcy_frequent_buckets(items: DataFrame, thresholds: DataFrame, n_buckets: int = 30_000_000) -> DataFrame:
    """PCY first pass: buckets whose pair count reaches the group's threshold.

    Every pair of every basket is hashed, frequent items or not.  The table of
    counters is a sparse grouped count, one row per non-empty bucket.
    """
    th = F.broadcast(thresholds.select("grp", "threshold"))
    counts = pairs_of(items).groupBy("grp", pair_bucket("a", "b", n_buckets).alias("bucket")).agg(
        F.count("*").alias("n_pairs")
    )
    return counts.join(th, "grp").where(F.col("n_pairs") >= F.col("threshold")).select(
        "grp", "bucket", "n_pairs"
    )


def next_candidates(frequent: DataFrame, k: int, size: tuple[int, int] | None = None) -> DataFrame:
    """A-Priori candidates of size ``k`` from frequent (k-1)-itemsets, per group.

    Two frequent (k-1)-itemsets that share their first k-2 items join into one
    k-itemset; it is kept when each of its other k-2 subsets of size k-1 is
    frequent too (an anti-join on the exploded subsets).  When the caller has
    measured ``frequent`` (`table_size`) and it is within the broadcast bound,
    both joins broadcast it instead of shuffling.
    """
    f = frequent.select("grp", "itemset")
    keyed = f.select(
        "grp",
        "itemset",
        F.slice("itemset", 1, k - 2).alias("prefix"),
        F.element_at("itemset", -1).alias("last"),
    )
    near = (lambda df: broadcast_within(df, *size)) if size else (lambda df: df)
    a = keyed.alias("a")
    b = keyed.select("grp", "prefix", F.col("last").alias("b_last")).alias("b")
    joined = a.join(near(b), ["grp", "prefix"]).where(F.col("a.last") < F.col("b_last"))
    cands = joined.select("grp", F.concat(F.col("a.itemset"), F.array(F.col("b_last"))).alias("itemset"))
    if k <= 2:
        return cands
    drops = F.sequence(F.lit(0), F.lit(k - 3))
    subsets = cands.select(
        "grp", "itemset",
        F.explode(F.transform(drops, lambda j: F.filter(F.col("itemset"), lambda x, i: i != j))).alias("subset"),
    )
    known = f.select("grp", F.col("itemset").alias("subset"))
    missing = subsets.join(near(known), ["grp", "subset"], "left_anti").select(
        "grp", "itemset"
    )
    if size:
        missing = broadcast_within(missing, *_candidates_size(*size))
    return cands.join(missing, ["grp", "itemset"], "left_anti")


def _candidates_size(n_frequent: int, longest: int) -> tuple[int, int]:
    """Bound on the candidates that ``n_frequent`` itemsets make: each joins two of them."""
    return n_frequent * (n_frequent - 1) // 2, 2 * longest


def mine_frequent(
    items: DataFrame,
    thresholds: DataFrame,
    pcy_buckets: int | None = None,
    max_size: int | None = None,
    part: Column | None = None,
) -> DataFrame:
    """All itemsets held by at least their group's threshold of baskets.

    Returns ``grp, itemset, size, support``.  With ``pcy_buckets`` set, level 2
    counts only pairs that fall in a frequent PCY bucket; the result is the
    same, the count is smaller.  ``max_size`` stops after that level.

    ``part``, an expression of ``basket_id``, splits each group's baskets; then
    ``thresholds`` has one row per part, and the result holds the itemsets
    that are frequent in any part, with their support over all of them.
    """
    th = _persist(thresholds.select("grp", "threshold").where(F.col("threshold") > 0))
    f1 = _persist(_reaching(items, "item", th, part))
    levels = [f1.select("grp", F.array("item").alias("itemset"), F.lit(1).cast("int").alias("size"), "support")]
    size = table_size(f1)
    if not size[0] or max_size == 1:
        return _union(levels)
    # Filters by frequent itemsets broadcast them behind their measured size, so baskets are not shuffled for them.
    trimmed = items.join(broadcast_within(f1, *size), ["grp", "item"])
    held = _persist(_in_order(trimmed.withColumn("start", F.array().cast("array<string>")), F.struct("support", "item")))
    tasks = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    k = 2
    while True:
        begun = _further(held)
        if not pcy_buckets or k > 2:
            # All that grows from one start is found in one task, unless its rows are too many for that.
            rows = _persist(begun.groupBy("grp", "start").agg(F.sum(F.size("items")).alias("n")))
            heaps = max(tasks, (rows.agg(F.sum("n")).first()[0] or 0) // max(START_ROWS, 1) + 1)
            wide = rows.where(F.col("n") > START_ROWS).select("grp", "start")
            n_wide = table_size(wide)
            skip = wide.groupBy("grp", F.slice("start", 1, k - 2).alias("start")).agg(F.collect_set(F.element_at("start", -1)).alias("skip"))
            some = held.join(skip, ["grp", "start"], "left") if n_wide[0] else held.withColumn("skip", F.lit(None).cast("array<string>"))
            levels.append(grown_itemsets(some, th, heaps, part, max_size))
            if not n_wide[0]:
                break
            begun = begun.join(broadcast_within(wide, *n_wide), ["grp", "start"], "left_semi")
        grown = begun.select("grp", "start", "basket_id", F.posexplode("items").alias("at", "item"))
        if pcy_buckets and k == 2:
            # Buckets count only pairs of frequent items: no other pair can be frequent.
            grown = grown.withColumn("bucket", F.pmod(F.xxhash64("start", "item"), F.lit(pcy_buckets)))
            buckets = _persist(_reaching(grown, "bucket", th, part).select("grp", "bucket"))
            grown = grown.join(broadcast_within(buckets, *table_size(buckets)), ["grp", "bucket"], "left_semi")
        fk = _persist(_reaching(grown.withColumn("grown", F.struct("start", "item")), "grown", th, part).select("grp", "grown.*", "support"))
        whole = F.array_sort(F.concat("start", F.array("item")))
        levels.append(fk.select("grp", whole.alias("itemset"), F.lit(k).cast("int").alias("size"), "support"))
        size = table_size(fk)
        if not size[0] or k == max_size:
            break
        kept = grown.join(broadcast_within(fk.drop("support"), *size), ["grp", "start", "item"], "left_semi")
        held = _persist(_in_order(kept, F.struct("at", "item")))
        k += 1
    return _union(levels)


def _in_order(rows: DataFrame, order: Column) -> DataFrame:
    """``grp, start, basket_id, items``: the items that each basket has for a start, in the order of ``order``."""
    items = F.transform(F.array_sort(F.collect_list(order)), lambda x: x["item"])
    return rows.groupBy("grp", "start", "basket_id").agg(items.alias("items"))


def _further(held: DataFrame) -> DataFrame:
    """The same baskets once for each item that can join the start, with the items that come after it."""
    each = held.select("grp", "start", "basket_id", "items", F.posexplode("items").alias("at", "item"))
    rest = F.slice("items", F.col("at") + 2, F.size("items"))
    return each.select("grp", F.concat("start", F.array("item")).alias("start"), "basket_id", rest.alias("items")).where(F.size("items") > 0)


#: What baskets and the itemsets packed for them must have in common to meet in one task.
MEET = ["grp", "first", "heap", "slice"]


def met(items: DataFrame, asked: DataFrame, needed: str = "item >= first") -> tuple[DataFrame, DataFrame, bool]:
    """Baskets and packed itemsets that meet in the columns `MEET`, and if an itemset meets its baskets in several tasks.

    Itemsets of ``asked`` (``itemset`` and perhaps ``weight``) meet the baskets
    that hold their first item, many packed in a row, so no row is made for an
    itemset and a basket, and no name is moved with each.  Where very many
    itemsets or baskets have the same first item, they are dealt out over
    several tasks.  ``needed`` tells which items of a basket are looked at.
    """
    first = F.col("itemset")[0].alias("first")
    n_held = items.groupBy(F.col("item").alias("first")).agg(F.count("*").alias("n_held"))
    spread = _persist(asked.groupBy(first).agg(F.count("*").alias("n")).join(n_held, "first").select(
        "first", F.expr(f"n div {TOGETHER} + 1").alias("heaps"), F.expr(f"n_held div {TOGETHER} + 1").alias("slices")
    ))
    near = broadcast_within(spread, *table_size(spread))
    deal = lambda key, n: F.pmod(F.xxhash64(key), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    dealt = asked.withColumn("first", first).join(near, "first").withColumn("heap", deal("itemset", "heaps"))
    packs = packed_itemsets(dealt).crossJoin(F.broadcast(items.select("grp").distinct())).select(
        "grp", "first", "heap", every("slices").alias("slice"), "names", "sizes", "members", "weights"
    )
    starts = items.withColumnRenamed("item", "first").join(near, "first").select("grp", "basket_id", "first", "heaps", deal("basket_id", "slices").alias("slice"))
    held = starts.join(items, ["grp", "basket_id"]).where(needed).select(
        "grp", "first", every("heaps").alias("heap"), "slice", F.col("basket_id").cast("string").alias("basket"), "item"
    )
    # Both sides come from the same items; the aliases tell their columns apart.
    packs = packs.select(*[F.col(c).alias(c) for c in packs.columns])
    return held, packs, not spread.where("slices > 1").isEmpty()


def count_candidates(items: DataFrame, candidates: DataFrame) -> DataFrame:
    """``grp, itemset, size, support``: baskets holding each candidate, for those held by at least one."""
    held, packs, sliced = met(items, candidates.select("itemset"))
    counts = held_itemsets(held, packs, MEET)
    if not sliced:
        return counts
    return counts.groupBy("grp", "itemset", "size").agg(F.sum("support").alias("support"))


def _empty_levels(items: DataFrame) -> DataFrame:
    return items.limit(0).select(
        "grp", F.array("item").alias("itemset"), F.lit(1).cast("int").alias("size"), F.lit(0).cast("bigint").alias("support")
    )


def _union(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for df in levels[1:]:
        out = out.unionByName(df)
    return out


def son_candidates(
    items: DataFrame, t: int, n_chunks: int = 4, pcy_buckets: int | None = None
) -> DataFrame:
    """SON pass 1: itemsets frequent within at least one chunk at its scaled threshold.

    ``items`` carries baskets in group 0; they are split into chunks by the
    portable hash of the basket id.  Returns distinct ``itemset, size``.
    """
    return son_mine(items, t, n_chunks, pcy_buckets)[0]


def son_mine(
    items: DataFrame, t: int, n_chunks: int = 4, pcy_buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """SON over baskets of one group: ``(candidates, frequent)`` with ``itemset, size`` and ``itemset, size, support``."""
    cands, freq = son_mine_groups(items, thresholds_table(items, t), n_chunks, pcy_buckets)
    return cands.drop("grp"), freq.drop("grp")


def son_mine_groups(
    items: DataFrame, thresholds: DataFrame, n_chunks: int = 4, pcy_buckets: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """SON candidates and the frequent itemsets of every group in one level-wise run.

    Every level counts itemsets per chunk of a group's baskets, once.  An
    itemset that some chunk finds frequent at its scaled threshold is a
    candidate; the sum of its counts is the support that a second pass over
    all baskets would find.  Returns ``(candidates, frequent)``:
    ``grp, itemset, size`` and ``grp, itemset, size, support``.
    """
    # The chunk travels inside the basket's id, so it is hashed once per item.
    baskets = items.select(
        "grp", F.struct(hash_bucket("basket_id", n_chunks).cast("int").alias("chunk"), F.col("basket_id").alias("id")).alias("basket_id"), "item"
    )
    per_chunk = baskets.groupBy("grp", "basket_id.chunk").agg(F.count_distinct("basket_id.id").alias("n_chunk"))
    sizes = per_chunk.withColumn("n", F.sum("n_chunk").over(Window.partitionBy("grp")))
    scaled = sizes.join(F.broadcast(thresholds), "grp").select(
        F.struct("grp", "chunk").alias("grp"), F.expr("(threshold * n_chunk + n - 1) div n").alias("threshold")
    )
    found = stored(mine_frequent(baskets, scaled, pcy_buckets=pcy_buckets, part=F.struct("grp", "basket_id.chunk")), "son-itemsets")
    frequent = found.join(F.broadcast(thresholds), "grp").where(F.col("support") >= F.col("threshold"))
    return found.select("grp", "itemset", "size"), frequent.select("grp", "itemset", "size", "support")


def son_verify(items: DataFrame, candidates: DataFrame, t: int) -> DataFrame:
    """SON pass 2: candidates held by at least ``t`` of all baskets."""
    counted = count_candidates(items, candidates)
    return counted.where(F.col("support") >= t)


def frequent_itemsets_fpgrowth(items: DataFrame, t: int) -> DataFrame:
    """The same result from Spark ML's parallel FP-growth (one group only).

    FP-growth takes a fraction and rounds the count up, so ``(t - 0.5) / N``
    selects exactly the itemsets with support of at least ``t``.
    """
    from pyspark.ml.fpm import FPGrowth

    from basketry.operators.baskets import basket_arrays

    baskets = basket_arrays(items)
    n = baskets.count()
    if n == 0 or t > n:
        return _empty_levels(items)
    model = FPGrowth(itemsCol="items", minSupport=(t - 0.5) / n, minConfidence=1.0).fit(baskets)
    fi = model.freqItemsets
    return fi.select(
        F.lit(0).alias("grp"),
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("support"),
    )


def itemsets_by_size(itemsets: DataFrame, with_support: bool = True) -> DataFrame:
    """One row per size: the count and the sorted list of itemsets of that size."""
    entry = F.struct("itemset", "support") if with_support else F.struct("itemset")
    return itemsets.groupBy("size").agg(
        F.count("*").alias("n_itemsets"),
        F.array_sort(F.collect_list(entry)).alias("itemsets"),
    )


def sample_baskets(items: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Items of a reproducible random sample of baskets.

    A basket is kept when a seeded hash of its id falls below ``fraction``, so
    the sample does not depend on partitioning or row order.
    """
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("basket_id")), F.lit(scale))
    return items.where(u < F.lit(int(fraction * scale)))


def _negative_border(known: DataFrame, items: DataFrame) -> Iterator[DataFrame]:
    """Itemsets not in ``known`` whose every subset one smaller is, those of one size at a time, smallest first.

    ``known`` holds ``grp, itemset, size`` and is closed under subsets.
    """
    largest = known.agg(F.max("size")).first()[0] or 0
    for k in range(1, largest + 2):
        if k == 1:
            asked = items.select("grp", F.array("item").alias("itemset")).distinct()
        else:
            asked = next_candidates(known.where(F.col("size") == k - 1), k).select("grp", "itemset")
        yield asked.join(known.where(F.col("size") == k).select("grp", "itemset"), ["grp", "itemset"], "left_anti")


def sampled_frequent_itemsets(items: DataFrame, t: int, fraction: float = 0.2, seed: int = 17) -> DataFrame:
    """Frequent itemsets found from a sample of baskets and confirmed over all of them.

    Toivonen's method: mine the sample at a lowered threshold, then count the
    sample's itemsets and their negative border (the smallest itemsets not
    found in the sample) over all baskets.  When no border itemset is frequent,
    the frequent itemsets found are all of them.  Otherwise the sample has
    missed some, and all baskets are mined, so the result is exact whatever the
    sample.  Returns ``grp, itemset, size, support`` with supports over all
    baskets.
    """
    sample = sample_baskets(items, fraction, seed)
    n_all = items.select("basket_id").distinct().count()
    n_sample = sample.select("basket_id").distinct().count()
    if n_all == 0:
        return _empty_levels(items)
    lowered = max(LEAST_SAMPLED, int(0.8 * t * n_sample / n_all))
    known = _persist(mine_frequent(sample, thresholds_table(sample, lowered)).select("grp", "itemset", "size"))
    for border in _negative_border(known, items):
        missed = count_candidates(items, _persist(border).select("itemset")).where(F.col("support") >= t)
        if not missed.isEmpty():
            return mine_frequent(items, thresholds_table(items, t))
    return count_candidates(items, known.select("itemset")).where(F.col("support") >= t)
