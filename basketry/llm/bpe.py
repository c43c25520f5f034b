"""Byte-pair encoding and decoding that encodes shared chunks once.

Texts are cut into chunks where a rolling hash of the last bytes hits a
fixed value, so a passage that several documents share is cut alike in each.
A chunk's inner part, between its first and last safe boundary, encodes the
same wherever it stands, and each worker keeps the tokens of parts it has
seen.  What lies around a cut is repaired: the end of one chunk and the start
of the next are encoded together, and where a chunk has no safe boundary the
repair grows into the next one.  The tokens equal those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.rolling import Rolling

#: How byte-level BPE splits a text before merging, and the token that a text may spell out.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Bytes hashed at a possible cut, and mean bytes between cuts.
REACH, SPACING = 16, 512
#: Least and most characters of kept parts, and how many characters a worker keeps.
SHORTEST, KEPT = 64, 4_000_000
#: Bytes of text, or tokens, that a worker turns at once.
TOGETHER = 1 << 20
#: No token spans a single space between two other characters and what stands before it.
SAFE = re.compile(r"(?<=[^\s]) (?=[^\s])")
#: White space of this length is encoded apart: the pattern can't match all of a much longer run.
LONG_GAP = re.compile(r"\s{10000,}")


class Encoder:
    """One vocabulary with the tokens of chunks that this worker has seen."""

    def __init__(self, ranks: str) -> None:
        import tiktoken

        with open(ranks, "rb") as lines:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.model = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
        self.seen: dict[str, np.ndarray] = {}
        self.room = KEPT

    def plain(self, text: str) -> np.ndarray:
        ids, start = [], 0
        for gap in LONG_GAP.finditer(text) if len(text) >= 10000 else ():
            # As in the pattern, the last character belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            ids += self.model.encode(text[start:gap.start()], allowed_special="all")
            ids += self.model._encode_single_piece(text[gap.start():end])
            start = end
        return np.array(ids + self.model.encode(text[start:], allowed_special="all"), np.int32)

    def part(self, text: str) -> np.ndarray:
        ids = self.seen.get(text)
        if ids is None:
            ids = self.plain(text)
            if len(text) > self.room:
                self.seen.clear()
                self.room = KEPT
            self.seen[text] = ids
            self.room -= len(text)
        return ids

    def encode(self, text: str) -> np.ndarray:
        cuts = chunk_ends(text)
        if len(cuts) < 2:
            return self.plain(text)
        out, loose, start = [], 0, 0
        for end in cuts:
            first = SAFE.search(text, start, end)
            last = text.rfind(" ", start, end) if first else -1
            while first and last > first.start() and not SAFE.match(text, last):
                last = text.rfind(" ", start, last)
            if first and last - first.start() >= SHORTEST:
                out += [self.plain(text[loose:first.start()]), self.part(text[first.start():last])]
                loose = last
            start = end
        return np.concatenate([*out, self.plain(text[loose:])])

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode_bytes(ids.tolist()).decode("utf-8", "replace")


def chunk_ends(text: str) -> list[int]:
    """Ends of the content-defined chunks of ``text``, in characters; the last is its length."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if len(data) <= REACH:
        return [len(text)]
    hits = np.flatnonzero(Rolling(data).windows(REACH) % np.uint64(SPACING) == 0) + REACH
    starts = np.cumsum((data & 0xC0) != 0x80)
    return [*np.unique(starts[hits - 1]).tolist(), len(text)]


@cache
def encoder(path: str) -> Encoder:
    return Encoder(path)


def in_pieces(column: pa.Array) -> Iterator[pa.Array]:
    """The rows of texts or token lists in slices of about ``TOGETHER`` bytes or tokens, so long rows take no more memory."""
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    whole = np.cumsum(pc.fill_null(length(column), 0).to_numpy(), dtype=np.int64) // TOGETHER
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(whole)) + 1).tolist(), len(column)]):
        if end > start:
            yield column.slice(start, end - start)


def encoded(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array; null encodes as the empty text.

    ``tokenizer`` is the path of a file of byte-level BPE ranks that executors
    can read.  The tokens are those of the tokenizers library for the same
    vocabulary; the rank-based encoder is several times faster.
    """
    @F.arrow_udf("array<int>")
    def encode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder(tokenizer)
        for texts in chain.from_iterable(map(in_pieces, parts)):
            ids = [model.encode(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))

    return docs.withColumn(ids_col, encode(text_col))


def decoded(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for."""
    @F.arrow_udf("string")
    def decode(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = encoder(tokenizer)
        for ids in chain.from_iterable(map(in_pieces, parts)):
            yield pa.array([model.decode(x.values.to_numpy()) if x.is_valid else None for x in ids], pa.string())

    return docs.withColumn(text_col, decode(ids_col))
