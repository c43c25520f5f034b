"""Collocations against counting every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from basketry.llm.collocations import Summary, collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def counted_plainly(rows: list[tuple], threshold: int, top: int) -> list[tuple]:
    """The same table from one counter of all phrases."""
    seen, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                seen.update((lang, *words[i:i + n]) for i in range(len(words) - n + 1))
    often = {k: a for k, a in seen.items() if len(k) > 2 and a >= threshold}
    hidden = {(p[0], *p[i:j]) for p in often for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and 100 * often[p] >= 80 * seen[(p[0], *p[i:j])]}
    found = []
    for p, a in often.items():
        cuts = [(2000000 * a // (seen[p[:k + 1]] + seen[(p[0], *p[k + 1:])]), k) for k in range(1, len(p) - 1)]
        score, k = min(cuts)
        if p not in hidden:
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), seen[p[:k + 1]], seen[(p[0], *p[k + 1:])]))
    found.sort()
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return out


def made_up_rows() -> list[tuple]:
    """Texts over few words, with every separator, repeated rows, ties and odd values."""
    rng = random.Random(3)
    names = ["New", "york", "été", "É", "a b", "x", "日本", "the", "of", "it's"]
    rows = []
    for k in range(300):
        text = "".join(rng.choice(names) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "! "]) for _ in range(rng.randrange(40)))
        rows.append((text, rng.choice(["en", "fr", None, "und"])))
    rows += [("tick tock " * 40, "en"), ("tick tock " * 40, "en"), (None, "en"), ("", None), (" \t ", "xx"), ("solo", "")]
    return rows


@pytest.mark.parametrize("threshold, top", [(12, 2000), (5, 7)])
def test_matches_plain_counts(spark, threshold, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, phrase int").repartition(5)
    got = collocations(docs, threshold, top)
    assert got.columns == COLUMNS
    assert sorted(tuple(r) for r in got.collect()) == sorted(counted_plainly(rows, threshold, top))


def test_no_rows_and_no_words(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("", "en")], empty.schema)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    summary, total = Summary(30), Counter()
    summary.room = 64  # far fewer counters than keys
    for _ in range(200):
        keys, counts = np.unique((rng.pareto(0.6, 3000) * 9).clip(0, 1e6).astype(np.uint32), return_counts=True)
        summary.add(keys, counts)
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    kept = set(summary.possible().tolist())
    assert {k for k, n in total.items() if n >= 30} <= kept
    assert summary.error > 0 and len(kept) < len(total)
