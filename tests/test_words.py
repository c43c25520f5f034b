"""Token jobs against a plain-Python tokeniser and counter."""

from __future__ import annotations

from collections import Counter, defaultdict

import brute
from basketry.plans import word_jobs


def _tables(request, which):
    return request.getfixturevalue(which)


def test_word_counts(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r.word: r.n for r in word_jobs.word_counts(spark, folder, y=2018).collect()}
        assert got == dict(brute.word_counts(folder, 2018))


def test_top_words(spark, sf001, odd):
    for folder in (sf001, odd):
        got = [tuple(r) for r in word_jobs.top_words(spark, folder, i=10, y=2018).orderBy("rank").collect()]
        assert got == brute.ranked(brute.word_counts(folder, 2018), 10)


def test_review_tokens(spark, sf001, odd):
    for folder in (sf001, odd):
        rv = brute.read(folder, "review_rows").drop_duplicates("review_id")
        stop = brute.stopwords(folder)
        want = set()
        for rid, text in zip(rv["review_id"], rv["text"]):
            kept = [t for t in brute.tokens(text) if t not in stop]
            want.update((rid, p + 1, t) for p, t in enumerate(kept))
        got = [tuple(r) for r in word_jobs.review_tokens(spark, folder).collect()]
        assert len(got) == len(want)
        assert set(got) == want


def test_top_words_per_year(spark, sf001, odd):
    for folder in (sf001, odd):
        rv = brute.read(folder, "review_rows")
        stop = brute.stopwords(folder)
        per = defaultdict(Counter)
        for d, t in zip(rv["date"], rv["text"]):
            if isinstance(d, str):
                per[int(d[:4])].update(w for w in brute.tokens(t) if w not in stop)
        want = {(y, *row) for y, c in per.items() for row in brute.ranked(c, 10)}
        got = {tuple(r) for r in word_jobs.top_words_per_year(spark, folder, i=10).collect()}
        assert got == want


def test_top_words_by_stars(spark, sf001, odd):
    for folder in (sf001, odd):
        rv = brute.read(folder, "review_rows")
        stop = brute.stopwords(folder)
        per = defaultdict(Counter)
        for s, t in zip(rv["stars"], rv["text"]):
            if s == s and s is not None:
                per[float(s)].update(w for w in brute.tokens(t) if w not in stop)
        want = {(s, *row) for s, c in per.items() for row in brute.ranked(c, 10)}
        got = {tuple(r) for r in word_jobs.top_words_by_stars(spark, folder, i=10).collect()}
        assert got == want


def test_tokeniser_on_generated_text(spark):
    """Generated strings full of the tricky characters, tokenised by Spark and by Python."""
    import random

    from basketry.functions.text import tokens_of

    alphabet = list("abcXYZ .,!?:;()[]'-_") + [
        " ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0",
        " ", " ", " ", " ", " ", " ", " ", "　", "​",
        "İ", "Σ", "σ", "ς", "ß", "Ǆ", "Ω", "é", "ﬃ", "ẞ",
    ]
    rng = random.Random(11)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 40))) for _ in range(400)]
    texts += ["ΟΔΟΣ ΣΟΦΟΣ", "İstanbul İİ", "  ", ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: list(r.t) for r in df.select("i", tokens_of("text").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.tokens(t), (repr(t), got[i], brute.tokens(t))
    nulls = spark.createDataFrame([(None,)], "text string").select(tokens_of("text").alias("t")).collect()
    assert nulls[0].t is None
