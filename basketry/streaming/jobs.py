"""Structured Streaming versions of the review jobs.

Each job has a ``start_*`` function that starts the streaming query over a
tables folder and returns the :class:`StreamingQuery`, and a ``*_view``
function that reads the job's current result from its output folder.  The
plain job function runs the stream over everything available
(``availableNow``), waits for it and returns the view; calling it again with
the same ``output`` and ``checkpoint`` resumes where it stopped.

Running aggregates keep their state in the state store without a watermark,
so no row is ever dropped for lateness; each batch's changed rows go to their
own batch folder (see :mod:`basketry.streaming.sinks`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.dates import year_of, year_prefix_matches
from basketry.operators import categories as C
from basketry.operators.upsert import REVIEW_TABLE_COLUMNS, as_utc, latest_lines
from basketry.operators.words import token_rows
from basketry.session import run_folder
from basketry.sources import review_json as RJ
from basketry.sources.files import path_exists
from basketry.sources import tables
from basketry.sources.stopwords import load_stopwords
from basketry.streaming.sinks import BATCH_COLUMN, batch_writer, complete_versions, latest_rows, numbers, read_batches, write_batch
from basketry.streaming.sources import stream_table


def _folders(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = output or run_folder(spark, name)
    return base, checkpoint or os.path.join(base, "_checkpoint")


# Trigger interval of a continuously running query (``available_now=False``).
TRIGGER_INTERVAL = "10 seconds"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or TRIGGER_INTERVAL)


def _start(
    df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, interval: str | None = None
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    return _trigger(writer, available_now, interval).start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# ---- running aggregates ---------------------------------------------------------------


def start_reviews_per_year(
    spark, tables_dir, output, checkpoint, max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger)
    counts = rv.where(F.col("date").isNotNull()).groupBy(year_of("date").alias("year")).agg(
        F.count("*").alias("n_reviews")
    )
    return _start(counts, batch_writer(os.path.join(output, "counts"), ["year"]), checkpoint, "update", available_now, interval)


def reviews_per_year_view(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(read_batches(spark, os.path.join(output, "counts"), "year int, n_reviews bigint"), ["year"])


def stream_reviews_per_year(spark, tables_dir, output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Running review counts per year; late rows of any age are counted."""
    out, ck = _folders(spark, "stream-reviews-per-year", output, checkpoint)
    _run(start_reviews_per_year(spark, tables_dir, out, ck, max_files_per_trigger))
    return reviews_per_year_view(spark, out)


def start_word_counts(
    spark, tables_dir, output, checkpoint, y=2018, max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger)
    stop = load_stopwords(tables.stopword_lines(spark, tables_dir))
    of_year = rv.where(year_prefix_matches("date", y)).select("text")
    counts = token_rows(of_year, stop).groupBy("word").agg(F.count("*").alias("n"))
    return _start(counts, batch_writer(os.path.join(output, "counts"), ["word"]), checkpoint, "update", available_now, interval)


def word_counts_view(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(read_batches(spark, os.path.join(output, "counts"), "word string, n bigint"), ["word"])


def stream_word_counts(spark, tables_dir, y=2018, output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Running counts of kept tokens in reviews of year ``y``."""
    out, ck = _folders(spark, "stream-word-counts", output, checkpoint)
    _run(start_word_counts(spark, tables_dir, out, ck, y, max_files_per_trigger))
    return word_counts_view(spark, out)


def start_category_avg_stars(
    spark, tables_dir, output, checkpoint, max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger).select("business_id", "stars")
    biz = tables.businesses(spark, tables_dir, "business_id", "categories").where(F.col("categories").isNotNull())
    cats = C.business_categories(biz).select("business_id", "category")
    pairs = rv.join(cats, "business_id")
    agg = pairs.groupBy("category").agg(
        F.count("stars").alias("n_reviews"), F.sum("stars").cast("double").alias("sum_stars")
    )
    return _start(agg, batch_writer(os.path.join(output, "sums"), ["category"]), checkpoint, "update", available_now, interval)


def category_avg_stars_view(spark: SparkSession, output: str) -> DataFrame:
    sums = latest_rows(
        read_batches(spark, os.path.join(output, "sums"), "category string, n_reviews bigint, sum_stars double"),
        ["category"],
    )
    return sums.where(F.col("n_reviews") > 0).select(
        "category", "n_reviews", (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars")
    )


def stream_category_avg_stars(spark, tables_dir, output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Running mean stars per category, reviews streamed against the static business table."""
    out, ck = _folders(spark, "stream-category-avg-stars", output, checkpoint)
    _run(start_category_avg_stars(spark, tables_dir, out, ck, max_files_per_trigger))
    return category_avg_stars_view(spark, out)


def start_active_users(
    spark, tables_dir, output, checkpoint, max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger)
    counts = rv.groupBy("user_id").agg(F.count("*").alias("n_reviews"))
    return _start(counts, batch_writer(os.path.join(output, "counts"), ["user_id"]), checkpoint, "update", available_now, interval)


def active_users_view(spark: SparkSession, output: str, m: int = 10) -> DataFrame:
    counts = latest_rows(read_batches(spark, os.path.join(output, "counts"), "user_id string, n_reviews bigint"), ["user_id"])
    return counts.where(F.col("n_reviews") > m)


def stream_active_users(spark, tables_dir, m=10, output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Users with more than ``m`` review rows so far, and their counts."""
    out, ck = _folders(spark, "stream-active-users", output, checkpoint)
    _run(start_active_users(spark, tables_dir, out, ck, max_files_per_trigger))
    return active_users_view(spark, out, m)


def start_windowed_review_counts(
    spark, tables_dir, output, checkpoint, lateness="1 day", max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    """Daily counts by ``loaded_at``; rows older than the watermark (max seen minus
    ``lateness``) are dropped, and the state of closed days is released.

    ``loaded_at`` has no time zone: days start at its own midnight, whatever
    the zone of the session."""
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger)
    ts = rv.select(as_utc(F.col("loaded_at")).alias("ts")).withWatermark("ts", lateness)
    counts = ts.groupBy(F.window("ts", "1 day").alias("w")).agg(F.count("*").alias("n_reviews"))
    midnight = lambda ts: F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")).cast("timestamp_ntz")
    flat = counts.select(
        midnight(F.col("w.start")).alias("day_start"),
        midnight(F.col("w.end")).alias("day_end"),
        "n_reviews",
    )
    return _start(flat, batch_writer(os.path.join(output, "counts"), ["day_start", "day_end"]), checkpoint, "update", available_now, interval)


def windowed_review_counts_view(spark: SparkSession, output: str) -> DataFrame:
    batches = read_batches(
        spark, os.path.join(output, "counts"), "day_start timestamp_ntz, day_end timestamp_ntz, n_reviews bigint"
    )
    return latest_rows(batches, ["day_start", "day_end"])


def stream_windowed_review_counts(
    spark, tables_dir, lateness="1 day", output=None, checkpoint=None, max_files_per_trigger=None
) -> DataFrame:
    """Daily review counts by load time with a lateness watermark."""
    out, ck = _folders(spark, "stream-windowed-review-counts", output, checkpoint)
    _run(start_windowed_review_counts(spark, tables_dir, out, ck, lateness, max_files_per_trigger))
    return windowed_review_counts_view(spark, out)


# ---- appends ------------------------------------------------------------------------------


def start_state_pairs(
    spark, tables_dir, output, checkpoint, state="NV", max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    """Headed CSV part files appended to ``<output>/pairs``; the file sink's
    metadata log makes each batch's files visible exactly once."""
    rv = stream_table(spark, tables_dir, "review_rows", max_files_per_trigger).select("user_id", "business_id")
    biz = tables.businesses(spark, tables_dir, "business_id", "state").where(F.col("state") == F.lit(state))
    pairs = rv.join(biz.select("business_id"), "business_id").select("user_id", "business_id")
    writer = (
        pairs.writeStream.format("csv")
        .option("header", True)
        .option("path", os.path.join(output, "pairs"))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def state_pairs_view(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema("user_id string, business_id string").option("header", True).csv(
        os.path.join(output, "pairs")
    )


def stream_state_pairs(spark, tables_dir, state="NV", output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """The state's user-business pairs, appended to a CSV folder as reviews stream in."""
    out, ck = _folders(spark, "stream-state-pairs", output, checkpoint)
    _run(start_state_pairs(spark, tables_dir, out, ck, state, max_files_per_trigger))
    return state_pairs_view(spark, out)


def _ingest_batch(output: str):
    def write(lines: DataFrame, batch_id: int) -> None:
        good, bad = RJ.parse_review_lines(lines)
        write_batch(good, os.path.join(output, "reviews"), batch_id)
        write_batch(bad, os.path.join(output, "quarantine"), batch_id)

    return write


def start_review_ingest(
    spark, tables_dir, output, checkpoint, max_files_per_trigger=None, available_now=True, interval=None
) -> StreamingQuery:
    lines = stream_table(spark, tables_dir, "review_json_lines", max_files_per_trigger)
    return _start(lines, _ingest_batch(output), checkpoint, "append", available_now, interval)


def review_ingest_view(spark: SparkSession, output: str, part: str = "reviews") -> DataFrame:
    return spark.read.parquet(os.path.join(output, part)).drop("batch_id")


def stream_review_ingest(spark, tables_dir, output=None, checkpoint=None, max_files_per_trigger=None) -> DataFrame:
    """Parsed good reviews appended per batch; bad lines to ``<output>/quarantine``."""
    out, ck = _folders(spark, "stream-review-ingest", output, checkpoint)
    _run(start_review_ingest(spark, tables_dir, out, ck, max_files_per_trigger))
    return review_ingest_view(spark, out)


# Batches of changes from one merge into the review table to the next.
MERGE_EVERY = 20


def _upsert_batch(tables_dir: str, output: str, merge_every: int):
    def write(lines: DataFrame, batch_id: int) -> None:
        good, _ = RJ.parse_review_lines(lines)
        write_batch(latest_lines(good), os.path.join(output, "changes"), batch_id)
        if (batch_id + 1) % merge_every == 0:
            compact_review_upsert(lines.sparkSession, tables_dir, output)

    return write


def start_review_upsert(
    spark, tables_dir, output, checkpoint, max_files_per_trigger=None, available_now=True, interval=None, merge_every=MERGE_EVERY
) -> StreamingQuery:
    """Each batch's winning change per review is appended to ``<output>/changes``.

    Every ``merge_every`` batches the changes are merged into the table; the view has all of them at any time.
    """
    lines = stream_table(spark, tables_dir, "review_json_lines", max_files_per_trigger)
    return _start(lines, _upsert_batch(tables_dir, output, merge_every), checkpoint, "append", available_now, interval)


def _compacted_versions(spark: SparkSession, output: str) -> list[int]:
    return complete_versions(spark, os.path.join(output, "table"))


def _merged_reviews(spark: SparkSession, tables_dir: str, output: str, through: int | None = None) -> DataFrame:
    """The review table as it is now with every change up to batch ``through``, and ``line_no``.

    ``line_no`` is null for rows of the review table, which give way to any
    line.  Rows that came from a line keep theirs in the merged tables, so an
    older version that arrives later loses against them.
    """
    base = tables.reviews(spark, tables_dir, *REVIEW_TABLE_COLUMNS).dropDuplicates(["review_id"])
    base = base.withColumn("line_no", F.lit(None).cast("bigint"))
    changes_path = os.path.join(output, "changes")
    if not path_exists(spark, changes_path):
        return base
    versions = _compacted_versions(spark, output)
    changes = spark.read.parquet(changes_path).where(F.col(BATCH_COLUMN) > (versions[-1] if versions else -1))
    if through is not None:
        changes = changes.where(F.col(BATCH_COLUMN) <= through)
    changes = changes.drop(BATCH_COLUMN)
    if versions:
        earlier = spark.read.parquet(os.path.join(output, "table", f"upto={versions[-1]}")).where("line_no is not null")
        changes = changes.unionByName(earlier.withColumnRenamed("loaded_at", "arrived_at"))
    winners = latest_lines(changes).withColumnRenamed("arrived_at", "loaded_at")
    return base.join(winners.select("review_id"), "review_id", "left_anti").unionByName(winners)


def review_upsert_view(spark: SparkSession, tables_dir: str, output: str) -> DataFrame:
    """The review table with every change so far merged in (merge on read).

    Lines already merged come from the latest merged table (see
    :func:`compact_review_upsert`), later ones from the batches written since.
    """
    return _merged_reviews(spark, tables_dir, output).select(*REVIEW_TABLE_COLUMNS)


def compact_review_upsert(spark: SparkSession, tables_dir: str, output: str) -> str:
    """Write the merged review table as a new version covering every batch so far.

    The version folder is named for the last batch it includes, so later views
    merge only newer batches; older versions stay until their owner removes them.
    """
    upto = max(numbers(spark, os.path.join(output, "changes"), BATCH_COLUMN), default=-1)
    target = os.path.join(output, "table", f"upto={upto}")
    if upto in _compacted_versions(spark, output):
        return target
    _merged_reviews(spark, tables_dir, output, through=upto).write.mode("overwrite").parquet(target)
    return target


def stream_review_upsert(
    spark, tables_dir, output=None, checkpoint=None, max_files_per_trigger=None, merge_every=MERGE_EVERY
) -> DataFrame:
    """Apply streamed new and edited reviews to the review table, latest version winning."""
    out, ck = _folders(spark, "stream-review-upsert", output, checkpoint)
    _run(start_review_upsert(spark, tables_dir, out, ck, max_files_per_trigger, merge_every=merge_every))
    compact_review_upsert(spark, tables_dir, out)
    return review_upsert_view(spark, tables_dir, out)
