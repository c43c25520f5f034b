"""Whiten embeddings with an eigendecomposition that takes in one vector at a time.

Every partition keeps the mean and spectrum of the vectors it has seen and
updates them by a centred rank-one change: the new eigenvalues are the roots
of a secular equation, after deflation of the directions that stay.  Two
partitions combine the same way, one change for each direction of the other
spectrum.  A last pass over all vectors (Rayleigh-Ritz) solves for the
covariance within the found directions, which removes gathered rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import stored

#: Directions returned for each vector, and the steps of one in which vectors are measured.
COMPONENTS, SCALE = 4, 256
#: How many partitions' spectra one task combines.
FAN = 16
_EPS = np.finfo(float).eps


def secular_roots(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z'``, for rising distinct ``d`` and no zero in ``z``.

    Root i lies between ``d[i]`` and ``d[i + 1]`` and is kept as its distance
    from the nearer one.  Each step solves the equation with both these
    poles exact and the effect of the others as it is at the last guess.
    """
    n, weight = len(d), z * z
    gap = np.append(np.diff(d), 2 * weight.sum())
    left, own = np.tri(n), np.eye(n, dtype=bool)
    middle = 1 + (weight / (d[None, :] - d[:, None] - gap[:, None] / 2)).sum(axis=1)
    right = np.append(middle[:-1] < 0, False)
    apart = d[None, :] - np.where(right, np.append(d[1:], 0), d)[:, None]
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, gap / 2)
    high[-1] = gap[-1]
    x = (low + high) / 2
    done = np.zeros(n, dtype=bool)
    for _ in range(80):
        inverse = 1 / (apart - x[:, None])
        value = 1 + inverse @ weight
        inverse *= inverse
        slope, below = inverse @ weight, (inverse * left) @ weight
        above = slope - below
        above[-1] = 0
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        after, before = np.where(right, gap + x, x), np.where(right, -x, gap - x)
        # With t from the lower pole: c - q / t + s / (gap - t) = 0.  From the upper one q and s change places.
        q, s = below * after * after, above * before * before
        c = value + below * after - above * before
        c, near = np.where(right, -c, c), np.where(right, s, q)
        b = c * gap + q + s
        root = np.sqrt(np.maximum(b * b - 4 * c * near * gap, 0))
        t = np.where(b > 0, 2 * near * gap, b - root) / np.where(b > 0, b + root, np.where(c == 0, 1, 2 * c))
        y = np.where(right, -t, t)
        # Steps converge so fast that the one after a small step is exact.
        close = np.abs(y - x) <= 1e-8 * np.abs(y)
        x = np.where(done, x, np.where(close | ((y > low) & (y < high)), y, (low + high) / 2))
        done |= close
        if done.all():
            break
    away = apart - x[:, None]
    # The weights for which these roots are exact keep the eigenvectors orthogonal.
    exact = np.prod(np.where(own, -away, away / np.where(own, 1.0, d[None, :] - d[:, None])), axis=0)
    vectors = np.copysign(np.sqrt(np.abs(exact)), z) / away
    return np.where(right, np.append(d[1:], 0), d) + x, (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T


class Spectrum:
    """Number, sums, mean and scattering of vectors, the last as eigenvalues in rising order and eigenvectors."""

    def __init__(self, size: int) -> None:
        self.n, self.sums, self.mean = 0, np.zeros(size, np.int64), np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def change(self, v: np.ndarray) -> None:
        """Add ``v v'`` to the scattering."""
        z = self.vectors.T @ v
        norm = np.linalg.norm(z)
        least = 8 * _EPS * max(self.values[-1], norm * norm)
        if norm * norm <= _EPS * least:
            return
        # Directions of equal value are turned until only one of them changes.
        ends = np.flatnonzero(np.diff(self.values) > least) + 1
        if len(ends) < len(z) - 1:
            for a, b in zip([0, *ends], [*ends, len(z)]):
                if b - a > 1 and (size := np.linalg.norm(z[a:b])) > 0:
                    mirror = z[a:b].copy()
                    mirror[-1] += np.copysign(size, mirror[-1])
                    mirror /= np.linalg.norm(mirror)
                    self.vectors[:, a:b] -= 2 * np.outer(self.vectors[:, a:b] @ mirror, mirror)
                    z[b - 1] = -np.copysign(size, z[b - 1])
                    z[a:b - 1] = 0
        moves = np.abs(z) * norm > least
        if moves.any():
            values, turned = secular_roots(self.values[moves], z[moves])
            self.values[moves] = values
            self.vectors[:, moves] = self.vectors[:, moves] @ turned
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, x: np.ndarray) -> None:
        away = x - self.mean
        self.n += 1
        self.sums += x
        self.mean += away / self.n
        self.change(away * np.sqrt((self.n - 1) / self.n))

    def merge(self, other: Spectrum) -> None:
        n = self.n + other.n
        away = other.mean - self.mean
        self.change(away * np.sqrt(self.n * other.n / n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.change(vector * np.sqrt(value))
        self.mean += away * (other.n / n)
        self.n, self.sums = n, self.sums + other.sums


_SPECTRUM = "part long, n long, sums array<long>, mean array<double>, axes array<double>, vectors array<double>"


def _row(part: int, s: Spectrum) -> pd.DataFrame:
    return pd.DataFrame([(part, s.n, s.sums, s.mean, s.values, s.vectors.ravel())], columns=["part", "n", "sums", "mean", "axes", "vectors"])


def _read(row) -> Spectrum:
    s = Spectrum(len(row.sums))
    s.n, s.sums, s.mean, s.values = row.n, np.array(row.sums, np.int64), np.array(row.mean, float), np.array(row.axes, float)
    s.vectors = np.array(row.vectors, float).reshape(len(s.sums), -1)
    return s


def fit_spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all rows of ``x``, arrays of ``size`` whole numbers; None without rows."""
    def taken(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Spectrum(size)
        for part in parts:
            for x in part["x"]:
                seen.add(x)
        if seen.n:
            yield _row(TaskContext.get().partitionId(), seen)

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        first, *rest = sorted(rows.itertuples(), key=lambda r: r.part)
        out = _read(first)
        for row in rest:
            out.merge(_read(row))
        return _row(first.part // FAN, out)

    spectra = stored(vectors.mapInPandas(taken, _SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.expr(f"part div {FAN}")).applyInPandas(joined, _SPECTRUM), "spectra")
    row = spectra.first()
    return _read(row) if row else None


def covariance_within(vectors: DataFrame, mean: np.ndarray, axes: np.ndarray, n: int) -> np.ndarray:
    """Covariance of all rows of ``x`` along the columns of ``axes``, summed over centred vectors."""
    size = axes.shape[1]

    def summed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for part in parts:
            for a in range(0, len(part), 4096):
                y = (np.stack(part["x"].iloc[a:a + 4096]) - mean) @ axes
                total += y.T @ y
        yield pd.DataFrame({"at": np.arange(size * size), "sum": total.ravel()})

    sums = vectors.mapInPandas(summed, "at int, sum double").groupBy("at").agg(F.sum("sum").alias("sum"))
    out = np.zeros(size * size)
    for at, value in sums.collect():
        out[at] = value / n
    return out.reshape(size, size)


def measured(vector: Column) -> Column:
    """The entries in whole steps of 1/256, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE))


def whitened(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``id, n, deviation, whitened, explained, identity_error`` for every usable vector.

    ``whitened`` has up to ``components`` uncorrelated entries of variance 1,
    along the directions in which vectors vary most; ``explained`` has each
    one's part of the whole variance.  Both leave out directions without
    variance.  Mean and variance count each distinct vector once, ``n`` of
    them.  ``deviation`` is the squared distance from the mean times n squared,
    exact; a value beyond 64 bits raises an error.  ``identity_error`` is the
    largest entry by which the measured covariance of ``whitened`` misses the identity.

    Rows whose vector is null, holds a null or non-finite entry, or doesn't
    have the usual number of entries are left out.  Other columns have no
    part in it.
    """
    empty = "id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v")).where((F.size("v") > 0) & F.forall("v", fine))
    rows = rows.select("id", measured(F.col("v")).alias("x"))
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("x") == usual.size)
    once = stored(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_spectrum(once, usual.size)
    mean, basis = fit.sums / fit.n, np.linalg.qr(fit.vectors)[0]
    values, turned = np.linalg.eigh(covariance_within(once, mean, basis, fit.n))
    total = values.sum()
    top = [i for i in np.argsort(-values)[:components] if values[i] > 64 * _EPS * total]
    axes = basis @ turned[:, top] / np.sqrt(values[top])
    error = np.abs(covariance_within(once, mean, axes, fit.n) - np.eye(len(top))).max() if top else 0.0

    @F.pandas_udf("array<double>")
    def along(x: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(x) - mean) @ axes)) if len(x) else pd.Series([], dtype=object)

    sums = F.array(*[F.lit(int(s)) for s in fit.sums]).cast("array<long>")
    apart = F.zip_with("x", sums, lambda x, s: (F.lit(fit.n).cast("long") * x - s) * (F.lit(fit.n).cast("long") * x - s))
    return rows.select(
        "id", F.lit(fit.n).cast("long").alias("n"), F.aggregate(apart, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"),
        along("x").alias("whitened"), F.array(*[F.lit(float(values[i] / total)) for i in top]).cast("array<double>").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
