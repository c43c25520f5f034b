"""Find passages of test items in training texts through a positional inverted index.

An item's windows are looked up by their two rarest words.  Only those words
are indexed: a posting says where in which text a word stands, and which
words stand around it.  Both posting lists, moved by the words' places in the
window, are intersected first; what is left is compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_if_small
from basketry.session import stored

#: Words in a window; a shorter item is one window.
WINDOW = 10
#: Two rare words of a window that stand this close, in any order, are a proximity match.
NEAR = 20
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of letters, digits and characters outside ASCII, A-Z as a-z; none for null."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(folded, GAPS), lambda w: w != "")


def windows(items: DataFrame) -> DataFrame:
    """``item, first, window``: the windows of every item, from its ``item`` and ``w``."""
    last = F.greatest(F.size("w") - WINDOW, F.lit(0))
    starts = items.where("size(w) > 0").select("item", "w", F.explode(F.sequence(F.lit(0), last)).alias("first"))
    return starts.select("item", "first", F.slice("w", F.col("first") + 1, WINDOW).alias("window"))


def postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, doc, at, around``: every place of ``terms`` in the ``w`` of ``texts``, with the words around it.

    ``around`` holds ``WINDOW - 1`` words on either side, fewer at the ends.
    """
    before = F.least(F.col("at"), F.lit(WINDOW - 1))
    places = texts.select("doc", "w", F.posexplode("w").alias("at", "term")).join(broadcast_if_small(terms), "term", "left_semi")
    return places.select("term", "doc", "at", before.alias("before"), F.slice("w", F.col("at") - before + 1, before + WINDOW).alias("around"))


def looked_up(texts: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct windows with their two rarest words, and the index of these words, both stored.

    How rare a word is, is counted over all texts.
    """
    wins = windows(items).groupBy("window").agg(F.collect_set("item").alias("items"))
    wins = stored(wins, "test-windows")
    vocabulary = broadcast_if_small(wins.select(F.explode("window").alias("term")).distinct())
    often = texts.select(F.explode("w").alias("term")).join(vocabulary, "term", "left_semi").groupBy("term").count()
    rare = wins.select("window", "items", F.posexplode("window").alias("at", "term")).join(often, "term")
    # A window with a word that no text has can't occur.
    held = F.count("*").over(Window.partitionBy("window")) == F.size("window")
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "term", "at"))
    rare = rare.withColumn("held", held).withColumn("rank", rank).where("held and rank <= 2")
    by = rare.groupBy("window").agg(
        F.first("items").alias("items"), F.min_by(F.struct("term", "at"), "rank").alias("a"), F.max_by(F.struct("term", "at"), "rank").alias("b"),
    )
    seeds = stored(by.select("window", "items", F.col("a.term").alias("term"), F.col("a.at").alias("offset"), F.col("b.term").alias("term2"), F.col("b.at").alias("offset2")), "test-terms")
    both = seeds.select("term").union(seeds.select("term2")).distinct()
    return seeds, stored(postings(texts, both), "postings")


def phrase_matches(seeds: DataFrame, index: DataFrame) -> DataFrame:
    """``doc, at, n, items``: every place where a window occurs, the number of its words, and its items."""
    # Windows of one item often share both words at the same distance: they meet the lists once.
    shift = F.col("offset2") - F.col("offset")
    pairs = seeds.select("term", "term2", shift.alias("shift")).distinct()
    first = index.join(broadcast_if_small(pairs), "term").select("term", "term2", "shift", "doc", "at", "before", "around", (F.col("at") + F.col("shift")).alias("at2"))
    second = index.select(F.col("term").alias("term2"), "doc", F.col("at").alias("at2")).distinct()
    met = first.join(second, ["term2", "doc", "at2"], "left_semi")
    found = met.join(broadcast_if_small(seeds.withColumn("shift", shift)), ["term", "term2", "shift"])
    begin = F.col("before") - F.col("offset")
    same = (begin >= 0) & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window"))
    return found.where(same).select("doc", (F.col("at") - F.col("offset")).alias("at"), F.size("window").alias("n"), "items")


def proximity_matches(seeds: DataFrame, index: DataFrame, near: int = NEAR) -> DataFrame:
    """``doc, items``: texts in which the two rarest words of a window stand at most ``near`` words apart."""
    pairs = seeds.where("offset != offset2").groupBy("term", "term2").agg(F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    block = F.floor(F.col("at") / near)
    left = index.select("term", "doc", "at", block.alias("block")).join(broadcast_if_small(pairs.select("term", "term2")), "term")
    left = left.select("term", "term2", "doc", "at", F.explode(F.array(block - 1, block, block + 1)).alias("block"))
    # A block holds at most ``near`` places of a word, so no list grows with the text.
    right = index.groupBy(F.col("term").alias("term2"), "doc", block.alias("block")).agg(F.array_sort(F.collect_set("at")).alias("ats"))
    close = F.exists("ats", lambda p: (p != F.col("at")) & (F.abs(p - F.col("at")) <= near))
    met = left.join(right, ["term2", "doc", "block"]).where(close).select("term", "term2", "doc").distinct()
    return met.join(broadcast_if_small(pairs), ["term", "term2"]).select("doc", "items")


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, n_hit, items, near_items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window of ten words
    of an item, or of a whole shorter item.  ``items`` lists the ids of the
    items with such windows, as strings in order, and ``near_items`` those of
    which two rare words of a window stand close together.  A null text has
    no words; an item without words matches nothing, and one without id
    counts in ``n_hit`` only.  Repeated rows are judged alike, and other
    columns have no part in it.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    texts = docs.select(key.alias("doc"), words(F.col(text_col)).alias("w"))
    seeds, index = looked_up(texts, items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w")))
    found = stored(phrase_matches(seeds, index), "test-passages")
    hit = found.select("doc", F.explode(F.expr("sequence(at, at + n - 1)")).alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    listed = lambda rows, name: rows.select("doc", F.explode("items").alias("item")).groupBy("doc").agg(F.array_sort(F.collect_set("item")).alias(name))
    marks = hit.join(listed(found, "items"), "doc", "left").join(listed(proximity_matches(seeds, index), "near_items"), "doc", "full")
    none = F.array().cast("array<string>")
    rows = texts.select("doc", F.size("w").cast("long").alias("n_words")).join(marks, "doc", "left")
    return rows.select(
        F.col("doc.id").alias("id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"),
    )
