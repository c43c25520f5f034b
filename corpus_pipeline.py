"""Prepare a corpus for training: filter, deduplicate, mix and tokenise documents.

``run(spark, tables_dir)`` takes the ``documents`` table through the stages.
Each writes its result, so a later one starts from stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import bpe, exact_dedup, mixing, quality, simhash
from basketry.session import stored
from basketry.sources.tables import read_table

TOXIC = "case when toxic = 1 then 'toxic' when toxic = 0 then 'clean' end"


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select(F.col("id").alias("_gone")), F.col("doc_id") == F.col("_gone"), "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the heuristics and resemble those labelled good."""
    trusted = quality.trusted_sample(read_table(spark, tables_dir, "labels"), F.col("quality") == 1)
    return quality.judged(docs, trusted, out="_verdict").where("_verdict.kept").select(docs.columns)


def exact_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_dedup.duplicate_groups(docs).where("not kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group linked by similar fingerprints."""
    groups = simhash.duplicate_groups(stored(simhash.fingerprints(docs), "simhash"))
    return _without(docs, groups.where("id != component"))


def domain_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix without toxic documents: each document is in it once or not at all, as its rate rounds.

    Only words that are telling by themselves count, so no document goes for its topic.
    """
    mix = mixing.mixed(docs, read_table(spark, tables_dir, "labels"), F.expr(TOXIC), {"toxic": None}, out="_mix", decisive=8.0, prior=10.0)
    return mix.where("_mix.rate >= 0.5").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return bpe.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_duplicates),
    ("SimHash near-dedup", near_duplicates),
    ("mixing to target weights", domain_mix),
    ("BPE encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the documents through all stages, each stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
