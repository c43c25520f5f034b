"""Market baskets built from visit or review pairs.

Mining works on the vertical form ``(group, basket_id, item)``: one row per
distinct item of a basket.  Mining itself gathers only the frequent items of a
basket into an array.  The full array form, one row per basket, is built only
when a caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.hashing import hash_bucket


def basket_items(pairs: DataFrame, basket: str, item: str, group: str | None = None) -> DataFrame:
    """Distinct ``(group, basket_id, item)``; rows with a null basket or item drop.

    ``group`` names a column that splits baskets into independent mining runs
    (a year); without it every basket is in group 0.
    """
    g = F.col(group) if group else F.lit(0)
    return (
        pairs.where(F.col(basket).isNotNull() & F.col(item).isNotNull())
        .select(g.alias("grp"), F.col(basket).alias("basket_id"), F.col(item).alias("item"))
        .distinct()
    )


def with_chunks(items: DataFrame, n_chunks: int) -> DataFrame:
    """Assign each basket to SON chunk ``h(basket_id) mod n_chunks`` (kept in ``grp``)."""
    return items.withColumn("grp", hash_bucket("basket_id", n_chunks).cast("int"))


def basket_arrays(items: DataFrame) -> DataFrame:
    """One row per basket: its sorted distinct items and their number."""
    return items.groupBy("basket_id").agg(F.array_sort(F.collect_list("item")).alias("items")).select(
        "basket_id", "items", F.size("items").cast("int").alias("size")
    )


def keep_large_baskets(items: DataFrame, f: int) -> DataFrame:
    """Items of baskets holding strictly more than ``f`` distinct items."""
    sizes = items.groupBy("grp", "basket_id").agg(F.count("*").alias("n_items"))
    big = sizes.where(F.col("n_items") > f).select("grp", "basket_id")
    return items.join(big, ["grp", "basket_id"], "left_semi")


def pair_counts(items: DataFrame) -> DataFrame:
    """Baskets holding each pair of distinct items, ``item_a < item_b``.

    A self-join on the basket: adaptive execution splits a skewed basket's
    partition, and the count combines map-side.
    """
    a = items.alias("a")
    b = items.alias("b")
    pairs = a.join(b, ["grp", "basket_id"]).where(F.col("a.item") < F.col("b.item"))
    return pairs.groupBy("grp", F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b")).agg(
        F.count("*").alias("support")
    )
