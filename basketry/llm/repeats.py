"""Remove every passage that occurs twice or more in a corpus, by radix passes over text windows.

A window is a string of ``WINDOW`` bytes.  Windows are ordered only as deep
as needed to tell which are equal, most significant digit first:

1. The first digit is the hash of an anchor, the smallest-hashed ``ANCHOR``
   bytes inside the window.  Neighbouring windows share it, so a run of them
   travels as one row.  Anchors that occur once end here.
2. The second digit is the hash of all bytes under a run.  Runs that occur
   twice are repeats as a whole.
3. Of the runs whose anchor recurs in other surroundings, those go on in which
   it recurs with the bytes before or after it that every window has.
4. Only these are split into their windows, whose own hashes are the last digit.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.rolling import Rolling
from basketry.llm.words import byte_batches
from basketry.session import discard, stored

WINDOW, ANCHOR = 200, 64
_REACH = WINDOW - ANCHOR + 1
#: A window holds at least so many bytes on one side of its anchor.
_SIDE = (WINDOW - ANCHOR) // 2
_PLACE = np.uint64((1 << 20) - 1)
_PIECE = (1 << 20) - 2 * WINDOW
#: Bytes of short texts that are hashed together.
_BLOCK = 1 << 16


def _block_runs(pieces: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The runs of several pieces of text, hashed as one array; none reaches from one piece into the next.

    Piece, first window in it, number of windows, anchor hash, whole hash,
    hashes to the left and right of the anchor, and last window with all the
    left side.
    """
    data, ends = np.concatenate(pieces), np.cumsum([len(p) for p in pieces])
    n = len(data) - WINDOW + 1
    rolling = Rolling(data)
    hashes = rolling.windows(ANCHOR)
    keys = np.full(-(-len(hashes) // _REACH) * _REACH, ~np.uint64(0))
    keys[: len(hashes)] = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
    rows = keys.reshape(-1, _REACH)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[:n], before[_REACH - 1:_REACH - 1 + n]) & _PLACE).astype(np.int64)
    for end in ends[:-1]:
        anchor[end - WINDOW + 1:end] = -1
    first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size, inside = np.diff(first, append=n), anchor[first] >= 0
    first, size = first[inside], size[inside]
    whole, at = rolling.stretches(first, first + size + WINDOW - 1), anchor[first]
    piece = np.searchsorted(ends, first, "right")
    start, end = np.concatenate([[0], ends])[piece], ends[piece]
    # Next to the end of a text a side is too short for any window: it is like no other.
    left = np.where(at - _SIDE >= start, rolling.stretches(np.maximum(at - _SIDE, 0), at + ANCHOR), whole)
    right = np.where(at + ANCHOR + _SIDE <= end, rolling.stretches(at, np.minimum(at + ANCHOR + _SIDE, len(data))), whole)
    return piece, first - start, size, *[x.view(np.int64) for x in (hashes[at], whole, left, right)], np.clip(at - _SIDE - first, 0, size - 1)


def runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The runs of many texts: number of the text, then the columns of ``_block_runs``, by text and place.

    Short texts are hashed together, long ones in overlapping pieces.
    """
    found, block, held = [(np.zeros(0, np.int64),) * 8], [], 0

    def finish() -> None:
        piece, first, *rest = _block_runs([data for _, _, data in block])
        text, offset = (np.array([b[k] for b in block])[piece] for k in (0, 1))
        found.append((text, first + offset, *rest))

    for text, data in enumerate(texts):
        for a in range(0, len(data) - WINDOW + 1, _PIECE):
            part = data[a:a + _PIECE + WINDOW - 1]
            if block and held + len(part) > _BLOCK:
                finish()
                block, held = [], 0
            block.append((text, a, part))
            held += len(part)
    if block:
        finish()
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_text(of: np.ndarray, n: int, *columns: np.ndarray) -> list[list[np.ndarray]]:
    """Every column cut into the parts of ``n`` texts."""
    cuts = np.searchsorted(of, np.arange(n + 1)).tolist()
    return [[x[i:j] for i, j in zip(cuts, cuts[1:])] for x in columns]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _removed(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[int, list, str]:
    """Bytes covered by the repeated windows, their maximal stretches, and the digest of the rest."""
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + sizes + WINDOW - 1, -1)
    gone = np.cumsum(edge)[:-1] > 0
    cuts = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return int(gone.sum()), cuts.tolist(), hashlib.sha256(data[~gone].tobytes()).hexdigest()


_RESULT = "n_bytes long, n_removed long, removed array<array<long>>, kept_sha256 string"

#: Places in the filters for anchors and documents, whatever the size of the corpus.
SLOTS = 1 << 27


def _filter(keys: DataFrame) -> Broadcast:
    """A bit for every 64-bit ``key`` modulo ``SLOTS``, 16 MB that every worker holds.

    A full filter lets more rows through to the exact joins that follow.
    """
    slot = F.pmod("key", F.lit(SLOTS))
    parts = keys.groupBy(F.shiftright(slot, 15).alias("part")).agg(F.bitmap_construct_agg(slot % 32768).alias("bits"))
    out = np.zeros((SLOTS // 32768, 4096), np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(out.ravel())


def _passed(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys % SLOTS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def _repeated_runs(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every document's size and digest, and the runs in it that are repeats or may hold some.

    The runs say whether they are repeated as a whole (``full``), and whether
    their anchor also stands in other surroundings (``open``).
    """
    @F.pandas_udf("array<long>")
    def anchors(texts: pd.Series) -> pd.Series:
        of, _, _, anchor, *_ = runs([_bytes(t) for t in texts])
        return pd.Series(_by_text(of, len(texts), anchor)[0])

    again = keyed.select(F.explode(anchors("text")).alias("key")).groupBy("key").count().where("count > 1")
    again = stored(again.select("key"), "repeated-anchors")
    known = _filter(again)

    @F.pandas_udf("n_bytes long, kept_sha256 string, a array<int>, n array<int>, h array<long>, whole array<long>, left array<long>, right array<long>, middle array<int>")
    def find(texts: pd.Series) -> pd.DataFrame:
        data = [_bytes(t) for t in texts]
        of, *found = runs(data)
        held = _passed(known.value, found[2])
        found = _by_text(of[held], len(data), *[x[held] for x in found])
        names = ["n_bytes", "kept_sha256", "a", "n", "h", "whole", "left", "right", "middle"]
        return pd.DataFrame(dict(zip(names, [[len(d) for d in data], [hashlib.sha256(d).hexdigest() for d in data], *found])))

    found = stored(keyed.select("id", "doc", find("text").alias("r")).select("id", "doc", "r.*"), "text-runs")
    live = found.select("doc", F.explode(F.arrays_zip("a", "n", "h", "whole", "left", "right", "middle")).alias("r")).select("doc", "r.*")
    live = stored(live.join(again.withColumnRenamed("key", "h"), "h", "left_semi"), "live-runs")
    sizes = stored(found.select("id", "doc", "n_bytes", "kept_sha256"), "text-digests")
    discard(found)
    kinds = live.groupBy("h", "whole").agg(F.count("*").alias("times"), F.min("doc").alias("first"))
    mixed = kinds.groupBy("h").agg(F.count("*").alias("n"), F.min("times").alias("least")).where("n > 1 and least = 1").select("h", F.lit(True).alias("open"))
    marked = live.join(kinds.join(mixed, "h", "left"), ["h", "whole"]).select(
        "doc", "a", "n", "left", "right", "middle", (F.col("times") > 1).alias("full"),
        (F.col("open").isNotNull() & ((F.col("times") == 1) | (F.col("doc") == F.col("first")))).alias("open"),
    ).where("full or open")
    marked = kept = stored(marked, "open-runs")
    # Runs repeated as a whole have one in ``open`` only, so sides are counted per kind of run.
    sides = live.select("h", "whole", "left", "right").distinct().select(F.explode(F.array_distinct(F.array("left", "right"))).alias("side"))
    sides = sides.groupBy("side").count().where("count > 1").select("side", F.lit(True).alias("held"))
    for side in ("left", "right"):
        marked = marked.join(sides.select(F.col("side").alias(side), F.col("held").alias(f"{side}_held")), side, "left")
    # Only windows with a side that recurs are split: those up to the middle have the left one, those from it on the right one.
    first = F.when(F.col("left_held").isNotNull(), F.lit(0)).otherwise(F.col("middle"))
    last = F.when(F.col("right_held").isNotNull(), F.col("n") - 1).otherwise(F.col("middle"))
    whole = marked.where("full").select("doc", "a", "n", F.lit(True).alias("full"), F.lit(False).alias("open"))
    part = marked.where("open and (left_held or right_held)").select("doc", (F.col("a") + first).alias("a"), (last - first + 1).alias("n"), F.lit(False).alias("full"), F.lit(True).alias("open"))
    marked = whole.union(part).distinct()
    of_doc = stored(marked.groupBy("doc").agg(F.collect_list(F.struct("a", "n", "full", "open")).alias("runs")), "marked-runs")
    for table in (live, kept):
        discard(table)
    return sizes, of_doc


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_bytes, n_removed, removed, kept_sha256`` for every row.

    ``removed`` lists the stretches ``[start, end)`` of UTF-8 bytes covered by
    a window that starts anywhere else too, in this text or another; all its
    places go.  ``kept_sha256`` is the digest of the bytes left.  Null counts
    as the empty text; repeated rows are copies of each other.

    Of most documents only hashes move.  Text moves for those with repeated
    runs, and again for those with windows of the third pass.  A passage in
    very many documents is summed before it moves.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc"))
    with byte_batches(docs.sparkSession):
        sizes, of_doc = _repeated_runs(keyed)
        touched = _filter(of_doc.select(F.col("doc").alias("key")))

        @F.pandas_udf("boolean")
        def has_runs(doc: pd.Series) -> pd.Series:
            return pd.Series(_passed(touched.value, doc.to_numpy()))

        @F.pandas_udf(_RESULT + ", a array<int>, n array<int>, w array<long>, p array<int>")
        def resolve(texts: pd.Series, a: pd.Series, n: pd.Series, full: pd.Series, split: pd.Series) -> pd.DataFrame:
            out = []
            for text, *rows in zip(texts, a, n, full, split):
                data = _bytes(text)
                start, size, whole, parted = (np.asarray(x if x is not None else [], kind) for x, kind in zip(rows, (int, int, bool, bool)))
                marks = places = np.zeros(0, np.int64)
                if parted.any():
                    x, m = start[parted], size[parted]
                    places = np.repeat(x - np.cumsum(m) + m, m) + np.arange(m.sum())
                    low = x.min()
                    marks = Rolling(data[low:places.max() + WINDOW]).windows(WINDOW).view(np.int64)[places - low]
                gone = _removed(data, start[whole], size[whole])
                out.append((len(data), *gone, start[whole], size[whole], marks, places))
            return pd.DataFrame(out, columns=["n_bytes", "n_removed", "removed", "kept_sha256", "a", "n", "w", "p"])

        fields = [F.col(f"runs.{c}") for c in ("a", "n", "full", "open")]
        joined = keyed.where(has_runs("doc")).join(of_doc, "doc").select("id", "text", resolve("text", *fields).alias("x"))
        first = stored(joined.select(
            F.monotonically_increasing_id().alias("row"), "id", F.when(F.size("x.p") > 0, F.col("text")).alias("text"), "x.*"
        ), "resolved-runs")
        windows = first.select("row", F.explode(F.arrays_zip("w", "p")).alias("w")).select("row", "w.*")
        twice = stored(windows.groupBy("w").count().where("count > 1").select("w"), "repeated-windows")
        known = _filter(twice.select(F.col("w").alias("key")))

        @F.pandas_udf("array<struct<w:long,p:int>>")
        def held(w: pd.Series, p: pd.Series) -> pd.Series:
            kept = [_passed(known.value, x) for x in w]
            return pd.Series([list(zip(x[k].tolist(), y[k].tolist())) for x, y, k in zip(w, p, kept)])

        likely = first.where("size(p) > 0").select("row", F.explode(held("w", "p")).alias("w")).select("row", "w.*")
        hits = likely.join(twice, "w", "left_semi").groupBy("row").agg(F.collect_list("p").alias("p"))

        @F.pandas_udf(_RESULT)
        def finish(texts: pd.Series, a: pd.Series, n: pd.Series, p: pd.Series) -> pd.DataFrame:
            out = []
            for text, starts, sizes, single in zip(texts, a, n, p):
                data = _bytes(text)
                starts, sizes = np.concatenate([starts, single]).astype(np.int64), np.concatenate([sizes, np.ones(len(single))]).astype(np.int64)
                out.append((len(data), *_removed(data, starts, sizes)))
            return pd.DataFrame(out, columns=["n_bytes", "n_removed", "removed", "kept_sha256"])

        columns = ["id", "n_bytes", "n_removed", "removed", "kept_sha256"]
        more = first.where("text is not null").select("row", "id", "text", "a", "n").join(hits, "row")
        more = stored(more.select("row", "id", finish("text", "a", "n", "p").alias("x")).select("row", "id", "x.*"), "finished-runs")
    rest = first.select("row", *columns).join(more.select("row"), "row", "left_anti")
    whole = sizes.join(of_doc.select("doc"), "doc", "left_anti").select(
        "id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.array().cast("array<array<long>>").alias("removed"), "kept_sha256"
    )
    return whole.unionByName(rest.select(columns)).unionByName(more.select(columns))
