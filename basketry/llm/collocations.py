"""Phrases whose words keep company: n-grams that are frequent for how frequent their parts are.

The first pass finds which n-grams can be frequent without holding a counter
for each.  N-grams are dealt to hash partitions, and every partition keeps a
Misra-Gries summary that merges what the texts' chunks have counted.  A
summary may forget rare n-grams, never one that reaches the threshold.  The
second pass counts exactly those n-grams that the summaries kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.rolling import Rolling, mix
from basketry.llm.words import byte_batches
from basketry.operators.ranking import top_k_per_group
from basketry.session import stored

#: Longest phrase in words.
LONGEST = 4
#: Bytes of text that are counted together, and bytes of text for each hash partition.
CHUNK, SHARE = 4 << 20, 8 << 20
#: The filter of n-grams to count has 2^27 bits (16 MB) whatever the corpus; a fuller one lets more rare n-grams into the exact count.
FILTER = 27
#: Lower-cases A-Z, and makes every break between pieces a line feed and every gap between words a space.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


class Words:
    """The words of a chunk of texts: their bytes, pieces and languages."""

    def __init__(self, texts: list[bytes], langs: list[str]) -> None:
        data = np.frombuffer((b"\n".join(texts) + b"\n").translate(FOLD), np.uint8)
        inside = (data != 32) & (data != 10)
        edges = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0))
        self.start, self.end = edges[::2], edges[1::2]
        self.piece = np.cumsum(data == 10)[self.start]
        self.names, codes = np.unique(np.array(langs, object), return_inverse=True)
        text_of = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), self.start, side="right")
        self.lang = codes[text_of]
        own = Rolling(np.frombuffer("\n".join(self.names).encode() + b"\n", np.uint8))
        sizes = np.cumsum([0] + [len(n.encode()) + 1 for n in self.names])
        self.salt = own.stretches(sizes[:-1], sizes[1:])
        self.hash = Rolling(data).stretches(self.start, self.end)
        inside[self.end] = True  # one gap after each word
        self.text, self.place = data[inside], np.cumsum(inside) - 1

    def phrase(self, first: int, words: int) -> str:
        a, b = self.place[self.start[first]], self.place[self.end[first + words - 1]]
        return self.text[a:b].tobytes().replace(b"\n", b" ").decode("utf-8", "replace")

    def ids(self) -> tuple[np.ndarray, int]:
        """A number for each word, the same for equal words only, and how many there are."""
        offsets = np.concatenate([[0], np.cumsum(self.end - self.start)]).astype(np.int64)
        letters = self.text[self.text > 32] if not len(self.start) else np.delete(self.text, self.place[self.end])
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.start), [None, pa.py_buffer(offsets), pa.py_buffer(letters.tobytes())])
        coded = words.dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words of all phrases of that length, and their hashes."""
        first, hashes = np.arange(len(self.start)), mix(self.hash ^ self.salt[self.lang])
        for n in range(1, LONGEST + 1):
            if n > 1:
                room = first + n - 1 < len(self.start)
                first, hashes = first[room], hashes[room]
                whole = self.piece[first] == self.piece[first + n - 1]
                first, hashes = first[whole], hashes[whole]
                hashes = mix(hashes * np.uint64(0xD1342543DE82EF95) + self.hash[first + n - 1])
            yield n, first, hashes


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    texts, langs, size = [], [], 0
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang")):
            texts.append(text.as_buffer().to_pybytes())
            langs.append(lang.as_py())
            size += len(texts[-1])
            if size >= CHUNK:
                yield Words(texts, langs)
                texts, langs, size = [], [], 0
    if texts:
        yield Words(texts, langs)


class Summary:
    """Misra-Gries counters of one hash partition: no key's count is more than ``error`` too low.

    Taking the same amount off every counter makes room.  Where that would
    make the error half the threshold, the summary grows instead, so it
    never has over four times its mass divided by the threshold, or ``ROOM``.
    """

    ROOM = 1 << 17

    def __init__(self, threshold: int) -> None:
        self.threshold, self.error, self.room = threshold, 0, self.ROOM
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting >= 2 * self.room:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self.waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self.waiting]])
        self.waiting, self.n_waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first)
        while len(self.keys) > self.room:
            cut = int(np.partition(self.counts, -self.room - 1)[-self.room - 1])
            if 2 * (self.error + cut) >= self.threshold:
                self.room *= 2
                continue
            self.error += cut
            self.keys, self.counts = self.keys[self.counts > cut], self.counts[self.counts > cut] - cut

    def possible(self) -> np.ndarray:
        """Every key that can have reached the threshold."""
        self.merge()
        return self.keys[self.counts + self.error >= self.threshold]


def _bits(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places for each 32-bit key in a partition's slice of 2^width bits."""
    other = keys * np.uint32(0x9E3779B1)
    return keys >> np.uint32(32 - width), (other ^ (other >> np.uint32(15))) >> np.uint32(32 - width)


def _split(hashes: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash partition out of 2^power, and the 32 bits that follow."""
    return (hashes >> np.uint64(64 - power)).astype(np.int64), (hashes << np.uint64(power) >> np.uint64(32)).astype(np.uint32)


def possible_phrases(docs: DataFrame, threshold: int, power: int) -> np.ndarray:
    """A filter that lets through every n-gram of ``text`` that is frequent in its ``lang``."""
    width = FILTER - power

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _chunks(batches):
            hashes, counts = np.unique(np.concatenate([h for _, _, h in words.grams()]), return_counts=True)
            part, keys = _split(hashes, power)
            found, first = np.unique(part, return_index=True)
            cuts = [*first.tolist(), len(part)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(found, pa.int64()),
                "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            })

    def summed(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(threshold)
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.uint32).astype(np.int64))
        slots = np.zeros(1 << width, bool)
        for places in _bits(summary.possible(), width):
            slots[places] = True
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(slots).tobytes()], pa.binary())})

    pieces = docs.mapInArrow(counted, "part long, keys binary, counts binary")
    slices = pieces.groupBy("part").applyInArrow(summed, "part long, bits binary")
    out = np.zeros((1 << power, (1 << width) // 8), np.uint8)
    for part, bits in slices.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out


def phrase_counts(docs: DataFrame, threshold: int = 30) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to four words that its language has ``threshold`` times or more.

    ``phrase`` null has the number of words of the language.
    """
    spark = docs.sparkSession
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    power = min(FILTER - 3, max(6, (size // SHARE).bit_length()))
    with byte_batches(spark):
        known = spark.sparkContext.broadcast(possible_phrases(docs, threshold, power))

        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slots = known.value
            for words in _chunks(batches):
                ids, n_ids = words.ids()
                group = np.full(len(ids), -1)
                langs, phrases, counts = list(words.names), [None] * len(words.names), np.bincount(words.lang, minlength=len(words.names)).tolist()
                for n, first, hashes in words.grams():
                    part, keys = _split(hashes, power)
                    here = np.ones(len(first), bool)
                    for places in _bits(keys, FILTER - power):
                        here &= (slots[part, places >> np.uint32(3)] << (places & np.uint32(7)).astype(np.uint8) & 128) > 0
                    first = first[here]
                    # Phrases are equal if their last words are, and what stands before these.
                    before = group[first] if n > 1 else words.lang[first]
                    first, before = first[before >= 0], before[before >= 0]
                    _, at, same, times = np.unique(before * n_ids + ids[first + n - 1], return_index=True, return_inverse=True, return_counts=True)
                    group = np.full(len(ids), -1)
                    group[first] = same
                    phrases += [words.phrase(i, n) for i in first[at].tolist()]
                    langs += words.names[words.lang[first[at]]].tolist()
                    counts += times.tolist()
                yield pa.RecordBatch.from_pydict({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.string()), "n": pa.array(counts, pa.int64())})

        found = docs.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return stored(found.where((F.col("n") >= threshold) | F.col("phrase").isNull()), "phrase-counts")


def collocations(docs: DataFrame, threshold: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of two to four words.

    A phrase's ``score`` compares how often it occurs, ``a``, with its two
    parts, ``l`` and ``r``, at the cut where they explain it best: a million
    if neither part occurs without the other.  ``n`` is the number of words
    of the language.  A phrase that stands inside a longer one four times
    out of five is left out.  Null texts have no words, a null language
    counts as ``und``, and repeated rows count again.  Words are compared
    as bytes, A-Z as a-z.  Other columns have no part in it.
    """
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(lang_col, F.lit("und")).alias("lang"))
    counts = phrase_counts(texts, threshold)
    known = counts.where("phrase is not null")
    listed = known.withColumn("w", F.split("phrase", " ")).where("size(w) > 1")
    part = lambda first, n: F.array_join(F.slice("w", first, n), " ")
    cuts = listed.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w")).alias("right"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = listed.where("size(w) > 2").select("lang", "n", "w", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("m"))
    inner = inner.select("lang", "n", "w", "m", F.explode(F.expr("sequence(1, size(w) - m + 1)")).alias("i"))
    longer = inner.groupBy("lang", part(F.col("i"), F.col("m")).alias("phrase")).agg(F.max("n").alias("longer"))
    kept = best.join(longer, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(20)) * 100 < cast(a as decimal(20)) * 80")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(kept.select("lang", "phrase", "a", "cut.*"), ["lang"], order, top, salt_key="phrase")
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
