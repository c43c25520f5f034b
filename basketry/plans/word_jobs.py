"""Token jobs over review text: counts, top words and per-group rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import words as W
from basketry.operators.categories import business_categories
from basketry.operators.keywords import keywords
from basketry.session import stored
from basketry.sources import tables
from basketry.sources.stopwords import load_stopwords


def _inputs(spark: SparkSession, tables_dir: str, *review_cols: str):
    rv = tables.reviews(spark, tables_dir, *review_cols)
    stop = load_stopwords(tables.stopword_lines(spark, tables_dir))
    return rv, stop


def word_counts(spark: SparkSession, tables_dir: str, y: int = 2018) -> DataFrame:
    return W.word_counts(*_inputs(spark, tables_dir, "date", "text"), y=y)


def top_words(spark: SparkSession, tables_dir: str, i: int = 10, y: int = 2018) -> DataFrame:
    return W.top_words(*_inputs(spark, tables_dir, "date", "text"), i=i, y=y)


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.review_tokens(*_inputs(spark, tables_dir, "review_id", "text"))


def top_words_per_year(spark: SparkSession, tables_dir: str, i: int = 10) -> DataFrame:
    return W.top_words_per_year(*_inputs(spark, tables_dir, "date", "text"), i=i)


def top_words_by_stars(spark: SparkSession, tables_dir: str, i: int = 10) -> DataFrame:
    return W.top_words_by_stars(*_inputs(spark, tables_dir, "stars", "text"), i=i)


def approx_top_words(spark: SparkSession, tables_dir: str, i: int = 10, y: int = 2018) -> DataFrame:
    return W.approx_top_words(*_inputs(spark, tables_dir, "date", "text"), i=i, y=y)


def category_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words most typical of each category's reviews; each review counts once.

    Words are counted per business before its categories come in, so a review
    is never multiplied by them.
    """
    rv, stop = _inputs(spark, tables_dir, "review_id", "business_id", "text")
    counts = W.token_rows(rv.dropDuplicates(["review_id"]), stop, ["business_id"]).groupBy("business_id", "word").count()
    pieces = business_categories(tables.businesses(spark, tables_dir, "business_id", "categories"))
    return keywords(stored(counts.withColumnRenamed("count", "n"), "business-words"), pieces, n)
