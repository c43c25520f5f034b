"""The pipeline keeps clean documents, and every corpus job returns one row per document."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from basketry.llm import queries
from basketry.sources.tables import read_table

#: Columns of every corpus job that has one row per document.
COLUMNS = {
    queries.secret_findings: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.equal_shards: "doc_id size text_crc32 law shard slot grown_shard old_shard",
    queries.token_round_trip: "doc_id n_tokens ids_sha256 decoded_sha256",
    queries.repeated_passages: "doc_id n_bytes n_removed n_spans kept_sha256",
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.document_languages: "doc_id held_out lang_pred score n_spans",
    queries.quality_verdicts: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept score",
    queries.language_model_scores: "doc_id held_out n_tokens n_known train_tokens base_score score",
    queries.benchmark_passages: "doc_id n_words n_hit n_items items_sha256 contaminated n_near_items",
}


@pytest.mark.parametrize("job", COLUMNS, ids=lambda f: f.__name__)
def test_one_row_per_document(spark, odd, job):
    got, docs = job(spark, odd), read_table(spark, odd, "documents", ["doc_id"])
    assert set(got.columns) == set(COLUMNS[job].split())
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(r.doc_id for r in docs.collect())


def test_pipeline_drops_what_it_should_and_nothing_else(spark, tmp_path):
    # Made up for the test: prose of invented words; "vile" and "nasty" mark the toxic texts, "$$ buy now" the junk.
    rng = random.Random(8)
    words = ["".join(rng.choices(["ka", "lo", "mi", "ten", "sur", "pa"], k=3)) for _ in range(400)]
    prose = lambda n=90: " ".join(rng.choices(words, k=n))
    clean = [prose() for _ in range(400)]
    toxic = [prose(80) + " vile nasty " + prose(5) for _ in range(80)]
    junk = ["$$ buy now " * 40 for _ in range(30)]
    texts = clean + toxic + junk + clean[:50] + [t + " !" for t in clean[50:90]] + [None]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 480), int(400 <= k < 480)) for k in range(0, 510, 2)], "doc_id long, quality int, toxic int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, exact, near, mix, tokens = left
    assert quality.isdisjoint(range(480, 510)) and len(quality & set(range(400))) >= 390
    assert exact == quality - set(range(510, 560))
    assert exact - near <= set(range(510, 610)) | set(range(400)) and len(near) >= len(exact) - 45
    assert near - mix == near & set(range(400, 480)) and tokens == mix
    assert set(docs.columns) >= {"doc_id", "text", "token_ids"}
