"""Language-model scores by prediction by partial matching over bytes.

Every context of up to four bytes is kept with its counts.  A byte seen after
the longest context takes its share there; otherwise the context's escape
share is paid and the next shorter context asked, with the bytes that the
longer one knows excluded.  Beside it stands a word unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.rolling import Rolling
from basketry.llm.words import small_batches
from basketry.session import stored

ORDER = 4
#: Five-byte strings that every worker holds with their shares; the others are joined.
STRINGS = 1 << 17
#: Words that every worker holds with their counts; the others are joined.
COMMON = 1 << 17
_BLOCK = 1 << 22
_WHITE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def _codes(text: bytes) -> Iterator[np.ndarray]:
    """Each byte, and a closing zero byte, with the four bytes before it in one number."""
    data = np.frombuffer(bytes(ORDER) + text + b"\0", np.uint8)
    for a in range(0, len(data) - ORDER, _BLOCK):
        x = data[a:a + _BLOCK + ORDER].astype(np.uint64)
        n = len(x) - ORDER
        code = x[:n]
        for k in range(1, ORDER + 1):
            code = code << np.uint64(8) | x[k:k + n]
        yield code


def _words(text: bytes) -> np.ndarray:
    """Hashes of the words of a lower-cased text, then 0 for its end."""
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(_WHITE[data].astype(np.int8), prepend=1, append=1))
    if not len(edge):
        return np.zeros(1, np.int64)
    return np.append(Rolling(data).stretches(edge[::2], edge[1::2]).view(np.int64), 0)


def corpus_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``kind, key, n`` over all texts: word hashes (kind 0) and five-byte strings (kind 1)."""
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        held: tuple[list, list] = ([], [])
        size = 0

        def flush() -> Iterator[pd.DataFrame]:
            for kind, keys in enumerate(held):
                if keys:
                    key, n = np.unique(np.concatenate(keys), return_counts=True)
                    yield pd.DataFrame({"kind": np.int32(kind), "key": key.view(np.int64), "n": n})
                    keys.clear()

        for part in parts:
            for text in part["text"]:
                raw = (text or "").encode("utf-8", "replace")
                held[0].append(_words(raw.lower()))
                for code in _codes(raw):
                    held[1].append(code)
                    size += len(code)
                    if size >= 2 * _BLOCK:
                        yield from flush()
                        size = 0
        yield from flush()

    rows = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def byte_contexts(strings: DataFrame) -> DataFrame:
    """``order, context, next, escape`` for every context of up to four bytes in ``strings`` (``key, n``).

    ``next`` holds the bytes seen there with their counts and shares.  A
    context with T bytes of D kinds keeps D/(T+D) for escapes.  Exclusion
    divides what the shorter context gives by the share it has left outside
    the bytes known here; ``escape`` is the log10 of the result.  No step
    brings more than 256 rows together under one key.
    """
    tails = strings.select("n", "key", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order"))
    tails = tails.groupBy("order", F.expr("key & (shiftleft(1L, 8 * order + 8) - 1)").alias("tail")).agg(F.sum("n").alias("n"))
    nodes = tails.groupBy("order", F.shiftright("tail", 8).alias("context")).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct(F.expr("int(tail & 255)").alias("byte"), "n")).alias("next")
    )
    size = F.col("total") + F.size("next")
    share = F.transform("next", lambda x: F.struct(x["byte"].alias("byte"), x["n"].alias("n"), (x["n"] / size).alias("share")))
    nodes = stored(nodes.select("order", "context", (F.size("next") / size).alias("spare"), share.alias("next")), "byte-contexts")
    shorter = nodes.select((F.col("order") + 1).alias("order"), F.col("context").alias("end"), F.col("next").alias("lower"))
    linked = nodes.withColumn("end", F.expr("context & (shiftleft(1L, 8 * greatest(order - 1, 0)) - 1)")).join(shorter, ["order", "end"], "left")
    known = F.filter("lower", lambda x: F.exists("next", lambda y: y["byte"] == x["byte"]))
    taken = F.aggregate(known, F.lit(0.0), lambda a, x: a + x["share"])
    left = F.greatest(1 - F.coalesce(taken, F.size("next") / 256), F.lit(1e-9))
    return stored(linked.select("order", "context", "next", F.log10(F.col("spare") / left).alias("escape")), "byte-contexts")


def string_scores(strings: DataFrame, contexts: DataFrame) -> DataFrame:
    """``key, value``: log10 probability of the last byte of every five-byte string after the others."""
    byte = F.expr("int(key & 255)")
    out = strings.select("key", F.lit(0.0).alias("value"), F.lit(True).alias("open"))
    for k in range(ORDER, -1, -1):
        node = contexts.where(F.col("order") == k).select("context", "next", "escape")
        # At most 257 contexts have under two bytes, each asked for by many strings.
        node = F.broadcast(node) if k < 2 else node
        out = out.join(node, F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * k) - 1)) == F.col("context"), "left")
        share = F.get(F.filter("next", lambda x: x["byte"] == byte), F.lit(0))["share"]
        gain = F.when(F.col("open"), F.coalesce(F.log10(share), "escape", F.lit(0.0))).otherwise(F.lit(0.0))
        out = out.select("key", (F.col("value") + gain).alias("value"), (F.col("open") & share.isNull()).alias("open"))
    return out.select("key", (F.col("value") - F.when(F.col("open"), math.log10(256)).otherwise(0.0)).alias("value"))


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


@dataclass
class Slots:
    """Values of keys in a sorted table: one probe by hash finds most, a search the others."""

    table: np.ndarray
    values: np.ndarray

    @cached_property
    def probes(self) -> tuple[np.uint64, np.ndarray, np.ndarray]:
        """Shift of the hash, and the key and value in every slot; made where it is used, not sent."""
        bits = max(8, int(4 * len(self.table)).bit_length())
        shift = np.uint64(64 - bits)
        held, value = np.full(1 << bits, ~np.uint64(0)), np.zeros(1 << bits)
        slot = self._slot(self.table, shift)
        held[slot], value[slot] = self.table, self.values
        return shift, held, value

    @staticmethod
    def _slot(keys: np.ndarray, shift: np.uint64) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> shift

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, 0 for those not in the table, and the places of these."""
        shift, held, value = self.probes
        slot = self._slot(keys, shift)
        out, rest = value[slot], np.flatnonzero(held[slot] != keys)
        out[rest] = 0
        hit, at = _find(self.table, keys[rest])
        out[rest[hit]] = self.values[at[hit]]
        return out, rest[~hit]


def scored(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Models learn from the rows where ``training`` holds.  ``base_score`` sums
    log10((c+1)/(N+V+1)) over the words and one end token, words being
    compared in lower-case A-Z by 64-bit hash.  ``score`` is the log10
    probability of the text's bytes by partial matching.  A null text counts
    as empty; repeated rows score alike.

    Words and strings that are common in the corpus are summed while the text
    is read; only the others, once per document, are joined with the counts of
    the whole corpus.
    """
    small_batches(docs)
    sc = docs.sparkSession.sparkContext
    counts = stored(corpus_counts(docs.where(training), text_col), "corpus-counts")
    words = counts.where("kind = 0").select("key", "n")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    contexts = byte_contexts(counts.where("kind = 1").select("key", "n"))
    strings = contexts.where(F.col("order") == ORDER).select("context", F.explode("next").alias("x")).select(
        (F.shiftleft("context", 8) + F.col("x.byte")).alias("key"), F.log10("x.share").alias("value"), "x.n"
    )

    def most(df: DataFrame, value: str, n: int) -> list[np.ndarray]:
        key, values = (c.to_numpy() for c in df.orderBy(F.desc("n"), "key").limit(n).select("key", value).toArrow().columns)
        order = np.argsort(key)
        return [key[order], values[order]]

    grams, shares = most(strings, "value", STRINGS)
    model = sc.broadcast((*most(words, "n", COMMON), Slots(grams.view(np.uint64), shares)))
    del grams, shares

    @F.pandas_udf("n_tokens long, known long, gain double, score double, rare array<long>, times array<long>, strings array<long>, string_times array<long>")
    def read(texts: pd.Series) -> pd.DataFrame:
        key, n, common = model.value
        rows = []
        for text in texts:
            raw = (text or "").encode("utf-8", "replace")
            word, times = np.unique(_words(raw.lower()), return_counts=True)
            hit, at = _find(key, word)
            gain = float(times[hit] @ np.log10(n[at[hit]] + 1.0)) if len(key) else 0.0
            score, others = 0.0, []
            for code in _codes(raw):
                value, rest = common.get(code)
                score += float(value.sum())
                others.append(code[rest])
            string, often = np.unique(np.concatenate(others), return_counts=True)
            rows.append((int(times.sum()), int(times[hit].sum()), gain, score, word[~hit], times[~hit], string.view(np.int64), often))
        return pd.DataFrame(rows, columns=["n_tokens", "known", "gain", "score", "rare", "times", "strings", "string_times"])

    rows = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), (~training).alias("held_out"), read(text_col).alias("r"))
        .select("row", "id", "held_out", "r.*"),
        "text-scores",
    )

    def others(keys: str, times: str) -> DataFrame:
        pairs = rows.select("row", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times"))).alias("w"))
        return pairs.select("row", "w.key", "w.times")

    rare = others("rare", "times").join(words, "key").select("row", "times", (F.col("times") * F.log10(F.col("n") + 1)).alias("extra"), F.lit(0.0).alias("bytes"))
    unusual = others("strings", "string_times")
    # Only strings never seen in training go through the shorter contexts.
    new = unusual.select("key").distinct().join(strings.select("key"), "key", "left_anti")
    values = strings.select("key", "value").unionByName(string_scores(new, contexts))
    unusual = unusual.join(values, "key").select("row", F.lit(0).cast("long").alias("times"), F.lit(0.0).alias("extra"), (F.col("times") * F.col("value")).alias("bytes"))
    joined = rare.union(unusual).groupBy("row").agg(F.sum("times").alias("more"), F.sum("extra").alias("extra"), F.sum("bytes").alias("bytes"))
    floor = float(np.log10(tokens + kinds + 1))
    return rows.join(joined, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("extra", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("bytes", F.lit(0.0))).alias("score"),
    )
