"""Quality filter: heuristics on word repetition, then a likelihood-ratio test.

The test asks whether a text looks more like trusted documents or like the
raw corpus.  Both are modelled as multinomials over hashed words and pairs of
adjacent words, so that odd words count and so does their order;
a document's score is the mean log ratio over its n-grams, so long and short
texts are held to one threshold.  Every document gets a verdict from its own
score alone, never from a random draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import words

SYMBOLS = r"[#*$%&|<>]"
#: Table size of the hashed n-grams, and so the bound on what is broadcast.
BUCKETS = 1 << 14
#: Most trusted documents that the trusted model is fitted on.
TRUSTED = 20_000
#: Weight, in n-grams, of the raw corpus as prior of the trusted model.
PRIOR = 1000.0
#: Mean log ratio under which a text is rejected: its n-grams are e times rarer in trusted text.
THRESHOLD = -1.0


def _windows(hashes: Column) -> Column:
    """Hash of every window of three word hashes."""
    places = F.when(F.size(hashes) > 2, F.sequence(F.lit(0), F.size(hashes) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), F.get(hashes, i + 2)))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _with_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add the ``MEASURES`` of ``text`` to ``docs``.

    ``n_repeat_words`` counts the words inside three-word windows that the
    text has twice or more.  Only texts that repeat a window are sorted by
    window hash: equal ones then stand side by side.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.withColumns({"_words": F.transform(words(text), lambda w: F.xxhash64(w)), "_lines": lines})
    step = step.withColumn("_windows", _windows(F.col("_words")))
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    step = step.withColumn(
        "_sorted",
        F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")),
    )
    ordered = F.col("_sorted")
    repeats = F.filter(ordered, lambda x, j: (x["h"] == F.get(ordered, j - 1)["h"]) | (x["h"] == F.get(ordered, j + 1)["h"]))
    step = step.withColumn("_starts", F.sort_array(F.transform(repeats, lambda x: x["i"])))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")),
        lambda a: a["n"],
    )
    return step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.char_length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
    }).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def heuristic_failed() -> Column:
    """Under 50 words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _hashes(text: Column) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def _buckets(hashes: Column) -> Column:
    """Buckets of all words and of all pairs of adjacent words, from the hashes of the words."""
    n = F.greatest(F.size(hashes) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def trusted_sample(labels: DataFrame, good: Column, id_col: str = "doc_id", most: int = TRUSTED) -> DataFrame:
    """Ids of at most ``most`` documents labelled ``good``, the same ones on every run."""
    ids = labels.where(good).select(F.col(id_col).alias("_trusted")).distinct()
    return ids.orderBy(F.xxhash64("_trusted"), "_trusted").limit(most)


def bucket_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row with ``ratios``: for each bucket the log ratio of the trusted to the raw model.

    The raw model counts every document, the trusted one those in
    ``trusted`` (from `trusted_sample`, whose bound makes it safe to
    broadcast).  Map-side sums leave at most ``BUCKETS`` rows per task to
    shuffle.  A bucket that the corpus never uses has ratio 0.
    """
    marked = docs.select(F.col(id_col).alias("_id"), _hashes(F.coalesce(F.col(text_col), F.lit(""))).alias("_hashes")).join(
        F.broadcast(trusted), F.col("_id") == F.col("_trusted"), "left"
    )
    counts = (
        marked.select(F.col("_trusted").isNotNull().cast("long").alias("good"), F.explode(_buckets(F.col("_hashes"))).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.sum("good").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    table = every.join(counts, "bucket", "left").na.fill(0).agg(
        F.sort_array(F.collect_list(F.struct("bucket", "raw", "good"))).alias("t"), F.sum("raw").alias("n"), F.sum("good").alias("n_good")
    )
    share = lambda x: x["raw"] / F.col("n")
    ratio = lambda x: F.when(
        (x["raw"] > 0) & (F.col("n_good") > 0), F.log((x["good"] + PRIOR * share(x)) / (F.col("n_good") + PRIOR) / share(x))
    ).otherwise(F.lit(0.0))
    return table.select(F.transform("t", ratio).alias("ratios"))


def judged(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "verdict") -> DataFrame:
    """``docs`` with one more column ``out``: the measures, ``base_failed``, ``score`` (mean log ratio) and ``kept``.

    Rows keep their place: the fitted model, ``BUCKETS`` numbers, travels to
    them inside the plan.  A null or empty text has no words, fails the
    heuristics and scores 0.  Repeated rows get equal verdicts.  Without
    trusted documents the test passes every text.
    """
    fitted = bucket_ratios(docs, trusted, id_col, text_col).select(F.array_join(F.col("ratios").cast("array<string>"), ",")).first()[0]
    ratios = F.split(F.lit(fitted), ",").cast("array<double>")
    rows = docs.select(F.struct("*").alias("_row"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    rows = rows.withColumn("_hashes", _hashes(F.col("_text")))
    total = F.aggregate(_buckets(F.col("_hashes")), F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    rows = (
        _with_measures(rows, F.col("_text"))
        .withColumn("score", total / F.greatest(2 * F.col("n_words") - 1, F.lit(1)))
        .withColumn("base_failed", heuristic_failed())
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= THRESHOLD))
    )
    # A generated column: filters on it are not pushed into the measures, which would repeat their work.
    one = F.explode(F.array(F.struct(*MEASURES, "score", "base_failed", "kept"))).alias("_verdict")
    kept_columns = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != out]
    return rows.select("_row", one).select(*kept_columns, F.col("_verdict").alias(out))
