"""Token statistics over review text.

Tokenising is a native expression (:func:`basketry.functions.text.tokens_of`)
followed by ``explode``; stop words are removed with an anti-join against the
stop-word list, broadcast after a size check.  Counting is a grouped count
with map-side combining, so frequent tokens never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.dates import year_of, year_prefix_matches
from basketry.functions.text import tokens_of
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ranking import top_k, top_k_per_group


def _without_stopwords(tokens: DataFrame, stopwords: DataFrame, column: str = "word") -> DataFrame:
    stop = broadcast_if_small(stopwords.select(F.col("word").alias(column)).distinct())
    return tokens.join(stop, column, "left_anti")


def token_rows(reviews: DataFrame, stopwords: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per kept token occurrence: ``*keep, word``."""
    keep = keep or []
    exploded = reviews.select(*keep, F.explode(tokens_of("text")).alias("word"))
    return _without_stopwords(exploded, stopwords)


def review_tokens(reviews: DataFrame, stopwords: DataFrame) -> DataFrame:
    """One row per kept token of each review with its place, from 1, among the kept ones.

    Stop words leave by an anti-join on the token; the window then numbers
    what is left of each review.
    """
    one = reviews.select("review_id", "text").dropDuplicates(["review_id"])
    occ = one.select("review_id", F.posexplode(tokens_of("text")).alias("pos", "token"))
    kept = occ.join(stopwords.select(F.col("word").alias("token")).distinct(), "token", "left_anti")
    w = Window.partitionBy("review_id").orderBy("pos")
    return kept.select("review_id", F.row_number().over(w).cast("int").alias("position"), "token")


def word_counts(reviews: DataFrame, stopwords: DataFrame, y: int = 2018) -> DataFrame:
    """Occurrences of every kept token in reviews whose date starts with ``y``."""
    of_year = reviews.where(year_prefix_matches("date", y)).select("text")
    return token_rows(of_year, stopwords).groupBy("word").agg(F.count("*").alias("n"))


def _word_order():
    return [F.desc("n"), F.asc("word")]


def top_words(reviews: DataFrame, stopwords: DataFrame, i: int = 10, y: int = 2018) -> DataFrame:
    """Statistic E: the ``i`` most frequent kept tokens of year ``y``."""
    ranked = top_k(word_counts(reviews, stopwords, y), _word_order(), i)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words_per_year(reviews: DataFrame, stopwords: DataFrame, i: int = 10) -> DataFrame:
    """Statistic E for every year at once (null dates skipped)."""
    dated = reviews.where(F.col("date").isNotNull()).select(year_of("date").alias("year"), "text")
    counts = token_rows(dated, stopwords, ["year"]).groupBy("year", "word").agg(F.count("*").alias("n"))
    ranked = top_k_per_group(counts, ["year"], _word_order(), i, salt_key="word")
    return ranked.select("year", F.col("rank").cast("int"), "word", "n")


def top_words_by_stars(reviews: DataFrame, stopwords: DataFrame, i: int = 10) -> DataFrame:
    """The ``i`` most frequent kept tokens per stars value, all years (null stars skipped)."""
    rated = reviews.where(F.col("stars").isNotNull()).select("stars", "text")
    counts = token_rows(rated, stopwords, ["stars"]).groupBy("stars", "word").agg(F.count("*").alias("n"))
    ranked = top_k_per_group(counts, ["stars"], _word_order(), i, salt_key="word")
    return ranked.select("stars", F.col("rank").cast("int"), "word", "n")


def approx_top_words(reviews: DataFrame, stopwords: DataFrame, i: int = 10, y: int = 2018) -> DataFrame:
    """Statistic E from a Count-Min pass and an exact recount of the heavy tokens only.

    When the heavy tokens cannot certify the top ``i`` (too few tokens, or the
    i-th count below the sketch's cut) the exact count decides instead.
    """
    from basketry.operators.sketches import heavy_hitters

    of_year = reviews.where(year_prefix_matches("date", y)).select("text")
    tokens = token_rows(of_year, stopwords)
    counts, certain = heavy_hitters(tokens, "word", i)
    if not certain:
        counts = tokens.groupBy("word").agg(F.count("*").alias("n"))
    ranked = top_k(counts, _word_order(), i)
    return ranked.select(F.col("rank").cast("int"), "word", "n")
