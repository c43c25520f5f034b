"""Market-basket jobs over visit exports and the state extract.

Case 1 baskets are the businesses each user visited in one year; case 2 are
the users each business received.  The SON jobs mine candidates per chunk
(A-Priori, or PCY for pairs) and verify them over all baskets.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators import itemsets as I
from basketry.plans.common import materialise, output_folder, write_split
from basketry.plans.state_jobs import state_pairs, write_state_pairs
from basketry.sources import tables
from basketry.sources import visits as V
from basketry.sources.files import read_pairs_csv, write_json

N_CHUNKS = 4
ITEMSET_COLUMNS = ["itemset", "size", "support"]


def _case_columns(case: int) -> tuple[str, str]:
    if case not in (1, 2):
        raise ValueError(f"case must be 1 or 2, not {case!r}")
    return ("user_id", "business_id") if case == 1 else ("business_id", "user_id")


def visit_items(spark: SparkSession, tables_dir: str, y: int | None = 2017, case: int = 1) -> DataFrame:
    """Basket items ``(grp, basket_id, item)`` of one year's visits (group 0)."""
    basket, item = _case_columns(case)
    visits = V.visits_of_year(tables.visit_lines(spark, tables_dir), y)
    return B.basket_items(visits, basket, item)


def read_visit_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.read_visit_csv(tables.visit_lines(spark, tables_dir))


def quarantine_bad_visits(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write good visits and the quarantine as Parquet tables; return the quarantine."""
    out = output_folder(spark, output, "visit-quarantine")
    checked = V.check_visit_lines(tables.visit_lines(spark, tables_dir))
    write_split(
        checked, V.split_checked_visits, (os.path.join(out, "visits"), os.path.join(out, "quarantine")),
        (["year", "user_id", "business_id"], None),
    )
    return spark.read.parquet(os.path.join(out, "quarantine"))


def _baskets(spark: SparkSession, tables_dir: str, y: int, case: int) -> DataFrame:
    key = _case_columns(case)[0]
    arrays = B.basket_arrays(visit_items(spark, tables_dir, y, case))
    return arrays.select(F.col("basket_id").alias(key), "items", "size")


def baskets_by_user(spark: SparkSession, tables_dir: str, y: int = 2017) -> DataFrame:
    return _baskets(spark, tables_dir, y, 1)


def baskets_by_business(spark: SparkSession, tables_dir: str, y: int = 2017) -> DataFrame:
    return _baskets(spark, tables_dir, y, 2)


def frequent_items(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    items = visit_items(spark, tables_dir, y)
    return I.frequent_items(items, I.thresholds_table(items, t)).select("item", "support")


def chunk_thresholds(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    items = B.with_chunks(visit_items(spark, tables_dir, y), N_CHUNKS)
    return I.chunk_thresholds(items, t, N_CHUNKS)


def son_candidates_apriori(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    return I.son_candidates(visit_items(spark, tables_dir, y), t, N_CHUNKS)


def next_candidates(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10, k: int = 3) -> DataFrame:
    """Size-k A-Priori candidates from the frequent (k-1)-itemsets."""
    items = visit_items(spark, tables_dir, y)
    found = I.mine_frequent(items, I.thresholds_table(items, t), max_size=k - 1)
    prev = found.where(F.col("size") == k - 1)
    return I.next_candidates(prev, k).select("itemset", F.lit(k).cast("int").alias("size"))


def itemset_support(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    items = materialise(visit_items(spark, tables_dir, y))
    cands = I.son_candidates(items, t, N_CHUNKS)
    return I.count_candidates(items, cands).select(*ITEMSET_COLUMNS)


def son_verify(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    items = materialise(visit_items(spark, tables_dir, y))
    cands = I.son_candidates(items, t, N_CHUNKS)
    return I.son_verify(items, cands, t).select(*ITEMSET_COLUMNS)


def frequent_itemsets(
    spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10, method: str = "apriori"
) -> DataFrame:
    """All itemsets of case-1 baskets with support of at least ``t``.

    ``method`` is ``apriori`` (level-wise joins) or ``fpgrowth`` (Spark ML).
    """
    items = visit_items(spark, tables_dir, y)
    if method == "fpgrowth":
        return I.frequent_itemsets_fpgrowth(items, t).select(*ITEMSET_COLUMNS)
    return I.mine_frequent(items, I.thresholds_table(items, t)).select(*ITEMSET_COLUMNS)


def itemsets_by_size(spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10) -> DataFrame:
    return I.itemsets_by_size(frequent_itemsets(spark, tables_dir, y, t))


def pair_counts(spark: SparkSession, tables_dir: str, y: int = 2017) -> DataFrame:
    return B.pair_counts(visit_items(spark, tables_dir, y)).select("item_a", "item_b", "support")


def frequent_itemsets_per_year(spark: SparkSession, tables_dir: str, t: int = 10) -> DataFrame:
    """Case-1 frequent itemsets of every year at once: the year is the mining group."""
    visits = V.visits_of_year(tables.visit_lines(spark, tables_dir), None).where(
        F.col("year").rlike(r"^[0-9]{4}\z")
    )
    items = B.basket_items(visits, "user_id", "business_id", group="year")
    found = I.mine_frequent(items, I.thresholds_table(items, t))
    return found.select(F.col("grp").alias("year"), *ITEMSET_COLUMNS)


def _son_report(
    spark: SparkSession, frequent: DataFrame, candidates: DataFrame, with_support: bool, output: str | None, name: str
) -> None:
    """JSON report of the candidates, then the frequent itemsets, each grouped by size and sorted.

    One line per itemset under a global sort by (section, size, itemset): the
    sort range-partitions the rows, so no size is ever gathered into one task,
    and the part files read in name order give the report in order.
    """
    out = output_folder(spark, output, name)
    c = candidates.select(F.lit(0).alias("section"), F.lit("Candidates").alias("kind"), "size", "itemset")
    f = frequent.select(
        F.lit(1).alias("section"), F.lit("Frequent Itemsets").alias("kind"), "size", "itemset",
        *(["support"] if with_support else []),
    )
    rows = c.unionByName(f, allowMissingColumns=True).orderBy("section", "size", "itemset")
    write_json(rows.drop("section"), os.path.join(out, "report"))


def _son_rows(frequent: DataFrame, candidates: DataFrame) -> DataFrame:
    fr = frequent.select(F.lit("frequent").alias("kind"), "size", "itemset", "support")
    ca = candidates.select(
        F.lit("candidate").alias("kind"), "size", "itemset", F.lit(None).cast("bigint").alias("support")
    )
    return fr.unionByName(ca)


def son_apriori(
    spark: SparkSession, tables_dir: str, case: int = 1, t: int = 10, y: int = 2017, output: str | None = None
) -> DataFrame:
    """SON with A-Priori over one year's visit baskets, case 1 or 2."""
    _case_columns(case)
    if t < 1:
        raise ValueError(f"support threshold must be at least 1, not {t!r}")
    items = materialise(visit_items(spark, tables_dir, y, case))
    cands, freq = I.son_mine(items, t, N_CHUNKS)
    _son_report(spark, freq, cands, False, output, f"son-apriori-case{case}")
    return _son_rows(freq, cands)


def son_apriori_case1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return son_apriori(spark, tables_dir, case=1)


def son_apriori_case2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return son_apriori(spark, tables_dir, case=2)


# ---- PCY over the state extract --------------------------------------------------------

PCY_BUCKETS = 30_000_000


def state_items(spark: SparkSession, tables_dir: str, state: str = "NV", f: int = 5) -> DataFrame:
    """Baskets of the state extract: each user's distinct businesses, more than ``f`` of them."""
    pairs = state_pairs(
        tables.reviews(spark, tables_dir, "user_id", "business_id"),
        tables.businesses(spark, tables_dir, "business_id", "state"),
        state,
    )
    return B.keep_large_baskets(B.basket_items(pairs, "user_id", "business_id"), f)


def pcy_threshold(n_baskets: int) -> int:
    """Default support for the state baskets: ``max(10, ceil(6 N / 100))``."""
    return max(10, (6 * n_baskets + 99) // 100)


def _n_baskets(items: DataFrame) -> int:
    return items.select("basket_id").distinct().count()


def pcy_frequent_buckets(
    spark: SparkSession, tables_dir: str, f: int = 5, n_buckets: int = PCY_BUCKETS, t: int | None = None
) -> DataFrame:
    items = materialise(state_items(spark, tables_dir, f=f))
    t = pcy_threshold(_n_baskets(items)) if t is None else t
    return I.pcy_frequent_buckets(items, I.thresholds_table(items, t), n_buckets).select("bucket", "n_pairs")


def pcy_frequent_pairs(
    spark: SparkSession, tables_dir: str, f: int = 5, n_buckets: int = PCY_BUCKETS, t: int | None = None
) -> DataFrame:
    items = materialise(state_items(spark, tables_dir, f=f))
    t = pcy_threshold(_n_baskets(items)) if t is None else t
    found = I.mine_frequent(items, I.thresholds_table(items, t), pcy_buckets=n_buckets, max_size=2)
    pairs = found.where(F.col("size") == 2)
    return pairs.select(
        F.col("itemset")[0].alias("item_a"), F.col("itemset")[1].alias("item_b"), "support"
    )


def son_candidates_pcy(
    spark: SparkSession, tables_dir: str, f: int = 5, n_buckets: int = PCY_BUCKETS, t: int | None = None
) -> DataFrame:
    items = materialise(state_items(spark, tables_dir, f=f))
    t = pcy_threshold(_n_baskets(items)) if t is None else t
    return I.son_candidates(items, t, N_CHUNKS, pcy_buckets=n_buckets)


def son_pcy(
    spark: SparkSession,
    tables_dir: str,
    f: int = 5,
    t: int | None = None,
    state: str = "NV",
    n_buckets: int = PCY_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """SON with PCY in the first pass over the state extract's user baskets."""
    cands, freq = _mined_pairs(spark, state_items(spark, tables_dir, state, f), t, n_buckets, output, "son-pcy")
    return _son_rows(freq, cands)


def _mined_pairs(
    spark: SparkSession, items: DataFrame, t: int | None, n_buckets: int, output: str | None, name: str
) -> tuple[DataFrame, DataFrame]:
    """SON with PCY over basket items, its JSON report, and the candidates and frequent itemsets."""
    items = materialise(items)
    t = pcy_threshold(_n_baskets(items)) if t is None else t
    if t < 1:
        raise ValueError(f"support threshold must be at least 1, not {t!r}")
    cands, freq = I.son_mine(items, t, N_CHUNKS, pcy_buckets=n_buckets)
    _son_report(spark, freq, cands, True, output, name)
    return cands, freq


def mine_pairs(
    spark: SparkSession, path: str, f: int = 5, t: int | None = None, n_buckets: int = PCY_BUCKETS, output: str | None = None
) -> DataFrame:
    """Frequent item sets of the baskets in any headed CSV of ``user_id,business_id`` lines at ``path``.

    A report of candidates and frequent itemsets is written as JSON below ``output``.
    """
    items = B.keep_large_baskets(B.basket_items(read_pairs_csv(spark, path), "user_id", "business_id"), f)
    return _mined_pairs(spark, items, t, n_buckets, output, "mined-pairs")[1].select(*ITEMSET_COLUMNS)


def mine_pairs_file(
    spark: SparkSession, tables_dir: str, state: str = "NV", f: int = 5, t: int | None = None, output: str | None = None
) -> DataFrame:
    """Write a state's pairs to ``user_business.csv``, replacing an earlier one, then mine that file."""
    folder = output_folder(spark, output, "pairs-file")
    return mine_pairs(spark, write_state_pairs(spark, tables_dir, state, folder), f, t, output=folder)


def son_pcy_per_state(
    spark: SparkSession, tables_dir: str, f: int = 5, t: int | None = None, n_buckets: int = PCY_BUCKETS, output: str | None = None
) -> DataFrame:
    """SON with PCY for every state at once; the state is the mining group.

    Below ``output`` each state gets a folder with its pairs as headed CSV, and
    one with its candidates and frequent itemsets as JSON, sorted by size.
    """
    out = output_folder(spark, output, "son-pcy-per-state")
    bz = tables.businesses(spark, tables_dir, "business_id", "state").where("state is not null")
    rv = tables.reviews(spark, tables_dir, "user_id", "business_id")
    joined = rv.join(bz, "business_id").select("state", "user_id", "business_id")
    joined.write.mode("overwrite").partitionBy("state").csv(os.path.join(out, "pairs"), header=True)
    items = materialise(B.keep_large_baskets(B.basket_items(joined, "user_id", "business_id", group="state"), f))
    sizes = items.groupBy("grp").agg(F.count_distinct("basket_id").alias("n"))
    usual = F.greatest(F.lit(10), F.expr("(6 * n + 99) div 100")) if t is None else F.lit(t)
    cands, freq = I.son_mine_groups(items, materialise(sizes.select("grp", usual.cast("bigint").alias("threshold"))), N_CHUNKS, n_buckets)
    rows = cands.select("grp", F.lit("Candidates").alias("kind"), "size", "itemset").unionByName(
        freq.select("grp", F.lit("Frequent Itemsets").alias("kind"), "size", "itemset", "support"), allowMissingColumns=True
    )
    report = rows.withColumnRenamed("grp", "state").orderBy("state", "kind", "size", "itemset")
    report.write.mode("overwrite").partitionBy("state").json(os.path.join(out, "report"))
    return freq.select(F.col("grp").alias("state"), *ITEMSET_COLUMNS)


def sampled_frequent_itemsets(
    spark: SparkSession, tables_dir: str, y: int = 2017, t: int = 10, fraction: float = 0.2, seed: int = 17
) -> DataFrame:
    """Case-1 frequent itemsets mined from a sample of baskets, confirmed over all baskets."""
    items = materialise(visit_items(spark, tables_dir, y, 1))
    found = I.sampled_frequent_itemsets(items, t, fraction, seed)
    return found.select("itemset", "size", F.col("support").cast("double").alias("support"))
