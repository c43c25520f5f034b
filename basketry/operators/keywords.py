"""Words typical of a group of texts: those it uses significantly more than all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.operators.ranking import top_k_per_group


def keywords(counts: DataFrame, members: DataFrame, n: int, key: str = "business_id", group: str = "category") -> DataFrame:
    """``<group>, rank, word, n_in, n_out, score``: the ``n`` most typical words of every group.

    ``counts`` holds how often each ``key`` uses a word (``key, word, n``), and
    ``members`` the groups of every ``key``, which may overlap.  ``score`` is
    the log-likelihood ratio of the word's frequency in the group and in all
    other texts.  The latter is the total less the group's own, so no group
    is ever compared with the texts of the others one by one.
    """
    members = members.select(key, group).distinct()
    counts = counts.join(members.select(key).distinct(), key, "left_semi")
    inside = counts.join(members, key).groupBy(group, "word").agg(F.sum("n").alias("n_in"))
    sizes = counts.groupBy(key).agg(F.sum("n").alias("n"))
    of_group = sizes.join(members, key).groupBy(group).agg(F.sum("n").alias("t"))
    everything = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    of_word = counts.groupBy("word").agg(F.sum("n").alias("n_all"))
    rows = inside.join(of_word, "word").join(broadcast_if_small(of_group), group)
    rows = rows.withColumn("n_out", F.col("n_all") - F.col("n_in")).withColumn("s", F.lit(everything) - F.col("t"))
    wide = lambda c: F.col(c).cast("decimal(19)")
    rows = rows.where((F.col("s") > 0) & (wide("n_in") * wide("s") > wide("n_out") * wide("t")))
    p = F.col("n_all") / F.lit(everything)
    part = lambda k, size: F.when(F.col(k) > 0, F.col(k) * F.log(F.col(k) / (F.col(size) * p))).otherwise(0.0)
    scored = rows.select(group, "word", "n_in", "n_out", (2 * (part("n_in", "t") + part("n_out", "s"))).alias("score"))
    ranked = top_k_per_group(scored, [group], [F.desc("score"), F.asc("word")], n, salt_key="word")
    return ranked.select(group, F.col("rank").cast("int").alias("rank"), "word", "n_in", "n_out", "score")
