"""Very long runs of one kind of character, and columns whose names clash."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from basketry.llm import bpe, secret_scan


def test_long_runs_of_words_and_dashes_are_scanned(spark):
    # Made up for the test: no real secrets.
    key = "k3J9xQ2mZ7pL5vR8tW1nB4"
    texts = ["a-" * 5000, "word-" * 20000 + "12", f"{'ab/' * 5000} {key}", "JkqPzvWxmTnBfRsLdGhYcQ123"]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, _left string")
    found = {r.doc_id: r for r in secret_scan.secret_spans(docs).collect()}
    assert [len(found[k].dense) for k in range(4)] == [0, 0, 1, 1]
    assert {r["_left"] for r in found.values()} == {"kept"}


@pytest.mark.parametrize("text", [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b", "x" + " " * 400_000 + "y" + "\t" * 20_000, "short   gap \n\n end  "])
def test_long_gaps_encode_as_in_the_library(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = bpe.Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    ids = model.encode(text)
    assert ids.tolist() == Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert model.decode(ids) == text


def test_texts_share_chunks():
    """Of a passage in several texts all but the ends is encoded once, whatever stands around it."""
    model = bpe.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    passage = " ".join(f"word{k * k} and more" for k in range(400))
    for k in range(20):
        text = f"Text {k} begins. {passage} It ends {k}."
        assert model.encode(text).tolist() == model.plain(text).tolist()
    assert sum(map(len, model.seen)) < 0.3 * 20 * len(passage)


def test_texts_are_turned_in_slices_of_bounded_length(spark):
    """A worker holds the tokens of about a mebibyte of text, however many or long the rows of a batch are."""
    texts = [None, "", "ab " * 200_000, None, *["some words " * 20_000] * 12, ""]
    slices = list(bpe.in_pieces(pa.array(texts)))
    assert pa.concat_arrays(slices).to_pylist() == texts
    assert len(slices) == 4 and max(pc.sum(pc.binary_length(s)).as_py() for s in slices) < 2 * bpe.TOGETHER
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = bpe.decoded(bpe.encoded(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for t in texts]
