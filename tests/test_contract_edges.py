"""Unusual lines, numbers and time zones that the delivered tables rarely hold.  All rows are made up for the tests."""

from datetime import datetime

import pytest

from basketry.plans import mining_jobs
from basketry.streaming import jobs as stream

LINE = '{"review_id":"r1","user_id":"u","business_id":"b","stars":1,"stars":4,"text":"t","date":"2020-01-01"}'
SCHEMA = "line_no bigint, source_file string, arrived_at timestamp_ntz, line string"


def _lines(spark, *lines):
    return spark.createDataFrame([(i, "a.json", datetime(2024, 1, 1), x) for i, x in enumerate(lines)], SCHEMA)


def test_years_with_line_breaks_are_quarantined(spark, tmp_path):
    rows = [(i, "a.csv", x) for i, x in enumerate(["year,user_id,business_id", "2017,u1,b1", "2017\n,u1,b1"])]
    spark.createDataFrame(rows, "line_no bigint, file_name string, line string").write.parquet(str(tmp_path / "visit_lines.parquet"))
    bad = mining_jobs.quarantine_bad_visits(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert [r.line for r in bad.collect()] == ["2017\n,u1,b1"]


def test_days_start_at_midnight_in_every_time_zone(spark, tmp_path):
    rows = [("r1", datetime(2020, 3, 8, 2, 30)), ("r2", datetime(2020, 3, 8, 23, 59)), ("r3", datetime(2020, 3, 9))]
    spark.createDataFrame(rows, "review_id string, loaded_at timestamp_ntz").write.parquet(str(tmp_path / "review_rows.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {r.day_start: r.n_reviews for r in stream.stream_windowed_review_counts(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {datetime(2020, 3, 8): 2, datetime(2020, 3, 9): 1}
