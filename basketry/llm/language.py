"""Language spans of mixed texts: script ranges, word scores and a Viterbi path."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Table size of hashed byte trigrams; a model holds this many numbers per language.
BUCKETS = 1 << 16
#: Log likelihood lost by switching the language between two words.
SWITCH = 8.0
#: A language is a candidate for a script that at least this share of its words use.
SCRIPT_SHARE = 0.01
#: First UTF-8 lead byte of each range of scripts: Latin, Greek, Cyrillic, Armenian and Hebrew,
#: Arabic, Indic to Thai, kana and symbols, Han, Hangul, others.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE2, 0xE4, 0xEA, 0xEE)
_SCRIPT = (np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1).astype(np.int8)
_SCRIPT[0x80:0xC0] = 0
_WHITE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
_BLOCK = 1 << 20


@dataclass
class Model:
    langs: list[str]
    table: np.ndarray  # buckets x languages: log shares of the trigrams
    candidate: np.ndarray  # scripts x languages: may words of the script be in the language


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the lower-cased text between spaces, the word each belongs to, and the words' lengths."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    white = _WHITE[data]
    first = ~white & np.concatenate([[True], white[:-1]])
    word = np.cumsum(first, dtype=np.int64) - 1
    return data, word, np.bincount(word[~white], minlength=int(first.sum()))


def _trigrams(data: np.ndarray, a: int, b: int) -> np.ndarray:
    """Buckets of the trigrams that end at each byte from ``a`` up to ``b``."""
    x = data[a - 2:b].astype(np.uint32)
    return ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _scripts(data: np.ndarray, word: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.int8)
    odd = np.flatnonzero(_SCRIPT[data])
    np.maximum.at(out, word[odd], _SCRIPT[data[odd]])
    return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Count the trigrams and scripts of every text with a language.

    Tasks return sums, so what reaches the driver is bounded by the table size
    times the number of languages, whatever the size of the corpus.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for part in parts:
            for text, lang in zip(part["text"], part["lang"]):
                total = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_STARTS), np.int64))
                data, word, lengths = _words(text)
                for a in range(2, len(data), _BLOCK):
                    total[:BUCKETS] += np.bincount(_trigrams(data, a, a + _BLOCK), minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(_scripts(data, word, len(lengths)), minlength=len(SCRIPT_STARTS))
        for lang, total in sums.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen.astype(np.int32), "n": total[seen]})

    texts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    rows = texts.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPT_STARTS), len(langs)))
    counts[rows["bucket"], np.searchsorted(langs, rows["lang"]) if langs else []] = rows["n"]
    shares = (counts[:BUCKETS] + 0.5) / (counts[:BUCKETS].sum(axis=0) + 0.5 * BUCKETS)
    scripts = counts[BUCKETS:]
    candidate = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    candidate[~candidate.any(axis=1)] = True
    return Model(langs, np.log(shares).astype(np.float32), candidate)


def word_scores(text: str, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each word in each language, and the words' lengths in bytes."""
    data, word, lengths = _words(text)
    scores = np.zeros((len(lengths), len(model.langs)), np.float32)
    for a in range(2, len(data) if len(lengths) else 0, _BLOCK):
        marks, own = model.table[_trigrams(data, a, a + _BLOCK)], np.maximum(word[a:a + _BLOCK], 0)
        starts = np.flatnonzero(np.diff(own, prepend=-1))
        scores[own[starts]] += np.add.reduceat(marks, starts)
    scores[~model.candidate[_scripts(data, np.maximum(word, 0), len(lengths))]] -= 1e4
    return scores, lengths


def best_paths(scores: list[np.ndarray], penalty: float = SWITCH) -> list[np.ndarray]:
    """The most likely language of every word of every text, switches penalised.

    All texts take a step of the Viterbi recursion together, longest first.
    """
    order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
    sizes = np.array([len(scores[i]) for i in order])
    if not len(sizes) or not sizes[0]:
        return [np.zeros(len(s), np.int8) for s in scores]
    flat, offset = np.concatenate([scores[i] for i in order]), np.cumsum(sizes) - sizes
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    stay, top = np.ones(flat.shape, bool), np.zeros(len(flat), np.int16)
    value = np.zeros((len(order), flat.shape[1]), np.float32)
    for t, n in enumerate(active):
        at, v = offset[:n] + t, value[:n]
        best = v.argmax(axis=1)
        other = v[np.arange(n), best][:, None] - penalty
        stay[at], top[at] = v >= other, best
        value[:n] = flat[at] + np.maximum(v, other)
    state, path = value.argmax(axis=1), np.zeros(len(flat), np.int16)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at, s = offset[:n] + t, state[:n]
        path[at] = s
        state[:n] = np.where(stay[at, s], s, top[at])
    out: list = [None] * len(scores)
    for i, a, n in zip(order, offset, sizes):
        out[i] = path[a:a + n]
    return out


def labelled(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``language``: its ``lang``, ``score`` and ``spans`` to every row.

    A span is ``(start, end, lang)`` in words.  ``lang`` covers most bytes of
    the words, and ``score`` is its share of them.  A text that is null or has
    no letter is ``und`` with score 0, and so is every text if the training
    rows named no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        known = [t if t and m.langs and any(map(str.isalpha, t)) else "" for t in texts]
        scored = [word_scores(t, m) for t in known]
        rows = []
        for path, (_, lengths) in zip(best_paths([s for s, _ in scored]), scored):
            if not len(path):
                rows.append(("und", 0.0, []))
                continue
            weight = np.bincount(path, lengths, len(m.langs))
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
            spans = [{"start": a, "end": b, "lang": m.langs[path[a]]} for a, b in zip(cuts, cuts[1:])]
            rows.append((m.langs[weight.argmax()], float(weight.max() / weight.sum()), spans))
        return pd.DataFrame(rows, columns=["lang", "score", "spans"])

    return docs.withColumn("language", label(text_col))
