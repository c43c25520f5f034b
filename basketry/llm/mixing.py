"""Mix a corpus to target token totals per domain, documents belonging to domains in part."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import words
from basketry.session import stored

#: Most labelled documents that the classifier is fitted on.
LABELLED = 20_000
#: A word must occur in so many labelled texts, and its odds between two domains must differ by this factor.
LEAST, DECISIVE = 5, 4.0
#: So many texts, with the word as often as in all domains, are added to each domain's count.
PRIOR = 3.0
STEPS, CLOSE = 40, 1e-6


def features(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set((text or "").lower().split())


def fit_domains(
    docs: DataFrame, labels: DataFrame, domain: Column, id_col: str = "doc_id", text_col: str = "text",
    decisive: float = DECISIVE, prior: float = PRIOR,
) -> pd.DataFrame:
    """Log weights per feature and domain, from at most ``LABELLED`` labelled documents.

    Equal texts count once, as that with the smallest id, so that a text with
    many copies is no evidence.  The row named "" holds the logs of the
    domains' shares.  A word's weight says how much more of a domain's
    documents have it than of all labelled ones.
    """
    known = labels.select(F.col(id_col).alias("_id"), domain.alias("domain")).where("domain is not null").orderBy(F.xxhash64("_id"), "_id", "domain").limit(LABELLED)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, Counter] = defaultdict(Counter)
        for part in parts:
            for text, kind in zip(part["text"], part["domain"]):
                sums[kind].update(features(text) | {""})
        for kind, seen in sums.items():
            yield pd.DataFrame({"feature": list(seen), "domain": kind, "n": list(seen.values())})

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(known), "_id")
    rows = rows.groupBy("text").agg(F.min_by("domain", F.struct("_id", "domain")).alias("domain"))
    counts = rows.mapInPandas(count, "feature string, domain string, n long").groupBy("feature", "domain").agg(F.sum("n").alias("count"))
    often = counts.groupBy("feature").agg(F.sum("count").alias("n"), F.collect_list(F.struct("domain", "count")).alias("by")).where((F.col("n") >= LEAST) | (F.col("feature") == ""))
    table = often.select("feature", F.explode("by").alias("x")).select("feature", "x.domain", "x.count").toPandas()
    if table.empty:
        return pd.DataFrame()
    wide = table.pivot(index="feature", columns="domain", values="count").fillna(0).sort_index(axis=1)
    sizes = wide.loc[""]
    usual = np.outer(wide.sum(axis=1), sizes / sizes.sum())
    logs = np.log((wide + prior) / (usual + prior))
    logs = logs[(logs.max(axis=1) - logs.min(axis=1) >= np.log(decisive)) | (logs.index == "")]
    logs.loc[""] = np.log(sizes / sizes.sum())
    return logs


def posteriors(docs: DataFrame, weights: pd.DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_row`` with the columns of ``docs``, its ``id``, ``n_tokens`` and ``posterior``, the probability of each domain in the order of the columns of ``weights``."""
    table, names = {k: v.to_numpy() for k, v in weights.iterrows()}, list(weights.columns)

    @F.pandas_udf("n_tokens long, posterior array<double>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            score = table[""] + sum((table[f] for f in features(text) if f in table and f), np.zeros(len(names)))
            share = np.exp(score - score.max())
            rows.append((len((text or "").split()), share / share.sum()))
        return pd.DataFrame(rows, columns=["n_tokens", "posterior"])

    rows = docs.select(F.struct("*").alias("_row"), F.col(id_col).alias("id"), judge(text_col).alias("_judged"))
    return rows.select("_row", "id", "_judged.*")


def fit_rates(judged: DataFrame, targets: list[float]) -> Column:
    """The nonnegative rate of each row at which expected domain totals match ``targets``.

    ``judged`` is stored output of `posteriors`.  Projected gradient
    descent on the squared misses, from rate 1: each step sums the totals and
    their curvature over all rows in one pass, and only these few numbers
    reach the driver.  The rate stays an expression of the row's posterior, so
    no table of rates is written between steps.
    """
    n = len(targets)
    p = [F.get("posterior", F.lit(d)) for d in range(n)]
    rate, want = F.lit(1.0), np.array(targets, float)
    for _ in range(STEPS):
        total = [F.sum(F.col("n_tokens") * F.col("rate") * x) for x in p]
        active = F.when(F.col("rate") > 0, F.col("n_tokens")).otherwise(F.lit(0))
        bend = [F.sum(active * p[a] * p[b]) for a in range(n) for b in range(n)]
        sums = np.array([x or 0.0 for x in judged.withColumn("rate", rate).agg(*total, *bend).first()], float)
        miss, curve = sums[:n] - want, sums[n:].reshape(n, n)
        if np.abs(miss).max() <= CLOSE * max(want.sum(), 1.0):
            break
        step = np.linalg.lstsq(curve + np.eye(n) * 1e-9 * max(np.trace(curve), 1.0), miss, rcond=None)[0]
        rate = F.greatest(rate - sum((x * float(s) for x, s in zip(p, step)), F.lit(0.0)), F.lit(0.0))
    return rate


def mixed(
    docs: DataFrame, labels: DataFrame, domain: Column, shares: dict[str, float | None], id_col: str = "doc_id", text_col: str = "text", out: str = "mix",
    decisive: float = DECISIVE, prior: float = PRIOR,
) -> DataFrame:
    """``docs`` with one more column ``out``: ``n_tokens, posterior, rate, copies``.

    ``shares`` gives each domain's part of the present number of tokens; a
    domain it leaves out keeps its total.  A share of None asks to do without
    the documents of a domain: its target is what the others seem to have of
    it, as no document is quite sure not to belong.  ``copies`` rounds the rate up or
    down by a hash of the id, so that expected totals hold.  A null or empty
    text has no tokens and weighs nothing.  Without labels every rate is 1.
    """
    weights = fit_domains(docs, labels, domain, id_col, text_col, decisive, prior)
    if weights.empty:
        tokens = F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long")
        none = F.array().cast("array<double>")
        return docs.withColumn(out, F.struct(tokens.alias("n_tokens"), none.alias("posterior"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies")))
    judged = stored(posteriors(docs, weights, id_col, text_col), "mixing")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0.0))
    of = [F.col("n_tokens") * F.get("posterior", F.lit(k)) for k in range(len(weights.columns))]
    # A domain's tokens in documents that more likely belong elsewhere.
    apart = [F.when(F.get("posterior", F.lit(k)) < 0.5, x).otherwise(0.0) for k, x in enumerate(of)]
    tokens, *now = judged.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), *map(total, of), *map(total, apart)).first()
    share = {d: shares.get(d, now[k] / max(tokens, 1)) for k, d in enumerate(weights.columns)}
    targets = [now[k + len(of)] if share[d] is None else share[d] * tokens for k, d in enumerate(weights.columns)]
    chance = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 20)) / F.lit(1 << 20)
    rated = judged.withColumn("rate", fit_rates(judged, targets)).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
    columns = [F.col("_row").getField(c).alias(c) for c in docs.columns if c != out]
    return rated.select(*columns, F.struct("n_tokens", "posterior", "rate", "copies").alias(out))
