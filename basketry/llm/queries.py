"""Corpus jobs over a folder of tables: ``(spark, tables_dir)`` to a table with one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, exact_dedup, language, mixing, ppm, quality, repeats, secret_scan, sharding, simhash
from basketry.llm.collocations import collocations
from basketry.llm.decontamination import contamination
from basketry.llm.whitening import whitened
from basketry.llm.words import split_bucket
from basketry.session import stored
from basketry.sources.tables import read_table

#: Domain of a labelled document, and the parts of all tokens that the mix aims at.
DOMAIN = "case when toxic = 1 then 'toxic' when quality = 0 then 'poor' when quality = 1 then 'good' end"
MIX = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality filter for every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    trusted = quality.trusted_sample(read_table(spark, tables_dir, "labels"), F.col("quality") == 1)
    return quality.judged(docs, trusted).select("doc_id", "verdict.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the equal one that stays, and the size of its group."""
    groups = exact_dedup.duplicate_groups(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return groups.withColumnRenamed("id", "doc_id")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    found = secret_scan.secret_spans(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, (name, *_) in enumerate(secret_scan.KNOWN)],
        F.sha2(secret_scan.spans_text(F.col("known")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.concat("known", "dense")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the tokens, and of the text decoded from them, for every document."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = bpe.encoded(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), ranks)
    return bpe.decoded(docs, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = stored(simhash.fingerprints(read_table(spark, tables_dir, "documents", ["doc_id", "text"])), "simhash")
    return simhash.duplicate_groups(prints).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model trained on four fifths of those that name theirs."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    held_out = split_bucket(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return language.labelled(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", F.size("language.spans").alias("n_spans")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and byte model scores of every document; a seventh of them is held out of training."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return ppm.scored(docs, split_bucket(F.col("doc_id"), 7) != 2).withColumnRenamed("id", "doc_id")


def equal_shards(spark: SparkSession, tables_dir: str, n_old: int = 16, n_new: int = 24) -> DataFrame:
    """Spread documents, now sharded by source, over shards of equal size, moving the fewest bytes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"])
    old = F.crc32(F.coalesce("source", F.lit("")).cast("binary")) % n_old
    return sharding.resharded(docs, old, n_old, n_new).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain posteriors of every document and how often it enters the target mix."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return mixing.mixed(docs, read_table(spark, tables_dir, "labels"), F.expr(DOMAIN), MIX).select("doc_id", "mix.*")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 200 bytes that stand elsewhere too, and a digest of what is left."""
    found = repeats.without_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of every language whose words keep company most, of all documents."""
    return collocations(read_table(spark, tables_dir, "documents", ["text", "lang"]))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding along the four directions of largest variance, one row each."""
    found = whitened(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    return found.select(
        F.col("id").alias("vec_id"), "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "x"),
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "x.whitened", "x.explained", "identity_error")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and a digest of these items."""
    docs, items = (read_table(spark, tables_dir, t, [k, "text"]) for t, k in (("documents", "doc_id"), ("benchmark", "item_id")))
    return contamination(docs, items).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
