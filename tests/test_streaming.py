"""Streaming jobs: after consuming everything, across restarts and small
batches, each equals its batch counterpart."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from basketry.plans import review_jobs
from basketry.streaming import jobs as J


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_source(spark, sf001, tmp_path_factory):
    """The sf0.01 tables, with the streamed ones split into two waves of files."""
    root = tmp_path_factory.mktemp("stream-src")
    first, full = str(root / "first"), str(root / "full")
    for name in ("business_rows", "stopword_lines"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        df.write.parquet(f"{first}/{name}.parquet")
        df.write.parquet(f"{full}/{name}.parquet")
    waves = {}
    for name, key in (("review_rows", "review_id"), ("review_json_lines", "line_no")):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        part = F.pmod(F.xxhash64(key), F.lit(2))
        waves[name] = (df.where(part == 0), df.where(part == 1))
        waves[name][0].repartition(3).write.parquet(f"{first}/{name}.parquet")
        df.write.parquet(f"{full}/{name}.parquet")
    return first, full, waves


def _add_second_wave(first, waves):
    for name, (_, second) in waves.items():
        second.repartition(3).write.mode("append").parquet(f"{first}/{name}.parquet")


def _round(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


def test_active_user_count_matches(spark, sf001):
    (row,) = review_jobs.active_user_count(spark, sf001).collect()
    assert J.stream_active_users(spark, sf001).count() == row.n_users


def test_ingest_quarantine_holds_bad_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "ingest")
    J.stream_review_ingest(spark, sf001, output=out)
    bad = J.review_ingest_view(spark, out, "quarantine")
    lines = spark.read.parquet(f"{sf001}/review_json_lines.parquet")
    good = J.review_ingest_view(spark, out)
    assert good.count() + bad.count() == lines.count()


def test_windowed_counts_drop_rows_behind_the_watermark(spark, tmp_path):
    # Made-up review rows: a second wave holds one day far behind the first.
    schema = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "review_rows.parquet")).schema
    day = datetime(2024, 5, 10, 12, 0, 0)

    def rows(times):
        return [(f"r{i}-{t.isoformat()}", "u", "b", 3.0, 0, 0, 0, "t", "2024-05-10", t) for i, t in enumerate(times)]

    src = str(tmp_path / "src")
    spark.createDataFrame(rows([day, day + timedelta(days=3)]), schema).write.parquet(f"{src}/review_rows.parquet")
    out = str(tmp_path / "out")
    J.stream_windowed_review_counts(spark, src, lateness="1 day", output=out)
    late = rows([day - timedelta(days=5), day + timedelta(days=3, hours=1)])
    spark.createDataFrame(late, schema).write.mode("append").parquet(f"{src}/review_rows.parquet")
    got = {r.day_start: r.n_reviews for r in J.stream_windowed_review_counts(spark, src, lateness="1 day", output=out).collect()}
    assert got == {datetime(2024, 5, 10): 1, datetime(2024, 5, 13): 2}


def test_latest_rows_take_the_highest_batch(spark, tmp_path):
    from basketry.streaming.sinks import latest_rows, read_batches, write_batch

    table = str(tmp_path / "counts")
    write_batch(spark.createDataFrame([(2018, 3), (2019, 1)], "year int, n_reviews bigint"), table, 0)
    write_batch(spark.createDataFrame([(2018, 5)], "year int, n_reviews bigint"), table, 1)
    got = {r.year: r.n_reviews for r in latest_rows(read_batches(spark, table), ["year"]).collect()}
    assert got == {2018: 5, 2019: 1}


def test_continuous_run_stops_and_resumes(spark, sf001, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = J.start_active_users(spark, sf001, out, ck, available_now=False, interval="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    first = _rows(J.active_users_view(spark, out))
    J.start_active_users(spark, sf001, out, ck).awaitTermination()
    assert _rows(J.active_users_view(spark, out)) == first
    (row,) = review_jobs.active_user_count(spark, sf001).collect()
    assert len(first) == row.n_users


def test_snapshots_take_the_place_of_older_batches(spark, tmp_path):
    from basketry.streaming.sinks import batch_writer, latest_rows, read_batches

    table = str(tmp_path / "counts")
    write = batch_writer(table, ["year"], every=2)
    # Made-up running counts: each batch holds the years that changed.
    for batch, rows in enumerate([[(2018, 1), (2019, 1)], [(2018, 2)], [(2020, 1)], [(2019, 4)], [(2018, 7)]]):
        write(spark.createDataFrame(rows, "year int, n_reviews bigint"), batch)
    write(spark.createDataFrame([(2018, 7)], "year int, n_reviews bigint"), 4)
    batches = read_batches(spark, table)
    assert not any(f"batch_id={n}/" in f for f in batches.inputFiles() for n in range(4))
    assert {r.year: r.n_reviews for r in latest_rows(batches, ["year"]).collect()} == {2018: 7, 2019: 4, 2020: 1}
