"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import stored

PREFIX = 64


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after deleting ASCII white space; null
    counts as empty.  The longest original text of a group stays, then the
    smallest id.  Rows that repeat an id stay or go together.

    Text is read once and leaves the scan as a length, the hash of a prefix
    and the full hash.  Groups are refined on these: only lengths seen twice
    go on to the prefix, only prefixes seen twice to the full hash.  All
    groupings sum on the map side, so thousands of copies are a few rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    rows = stored(
        docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("chars"), plain.alias("plain")).select(
            "id", "chars", F.octet_length("plain").alias("length"),
            F.xxhash64(F.left("plain", F.lit(PREFIX))).alias("prefix"), F.unhex(F.sha2("plain", 256)).alias("digest"),
        ),
        "exact-dedup",
    )
    twice = lambda df, *keys: df.groupBy(*keys).count().where("count > 1").drop("count")
    same_length = rows.join(twice(rows, "length"), "length", "left_semi")
    same_prefix = same_length.join(twice(same_length, "length", "prefix"), ["length", "prefix"], "left_semi")
    groups = (
        same_prefix.groupBy("digest", "chars").agg(F.count("*").alias("n"), F.min("id").alias("first"))
        .groupBy("digest").agg(F.sum("n").alias("group_size"), F.max_by("first", "chars").alias("keep_id"))
        .where("group_size > 1")
    )
    return rows.join(groups, "digest", "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id").eqNullSafe(F.col("id")) | F.col("group_size").isNull(), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
