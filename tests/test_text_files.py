"""File readers give what the line-table readers give for the same lines."""

from __future__ import annotations

import os

import brute
from basketry.plans import mining_jobs
from basketry.sources import text_files


def _write_files(table, folder, file_col):
    """Each file of the line table written back as a text file, lines in order."""
    os.makedirs(folder, exist_ok=True)
    for i, (_, grp) in enumerate(table.sort_values("line_no").groupby(file_col, sort=True)):
        with open(os.path.join(folder, f"part{i}.txt"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(grp["line"]) + "\n")


def test_read_visit_files_matches_line_table(spark, sf001, tmp_path):
    folder = str(tmp_path / "visits")
    _write_files(brute.read(sf001, "visit_lines"), folder, "file_name")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = sorted(tuple(r)[1:] for r in text_files.read_visit_files(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted(tuple(r)[1:] for r in mining_jobs.read_visit_csv(spark, sf001).collect())
    assert got == want


def test_line_numbers_keep_file_order(spark, tmp_path):
    folder = str(tmp_path / "plain")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        fh.write("".join(f"line {i}\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        rows = text_files.read_text_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.line for r in rows] == [f"line {i}" for i in range(3000)]
    assert rows[0].line_no == 0


def test_scan_word_list_keeps_words_verbatim(spark, tmp_path):
    from basketry.sources.stopwords import scan_word_list

    path = tmp_path / "stop.txt"
    # Made-up list: a capitalised entry, one with a leading space, a repeat.
    path.write_text("the\nThe\n i\nthe\nand\n", encoding="utf-8")
    assert sorted(r.word for r in scan_word_list(spark, str(path)).collect()) == [" i", "The", "and", "the"]


def test_read_json_records_infers_schema(spark, tmp_path):
    path = tmp_path / "business.json"
    # Made-up business records.
    path.write_text('{"business_id": "b1", "stars": 4.5, "state": "NV"}\n{"business_id": "b2", "state": "AZ"}\n')
    df = text_files.read_json_records(spark, str(path))
    assert dict(df.dtypes) == {"business_id": "string", "stars": "double", "state": "string"}
    assert sorted((r.business_id, r.stars) for r in df.collect()) == [("b1", 4.5), ("b2", None)]


def test_discarded_tables_are_deleted(spark):
    import os

    from basketry.session import discard, stored

    table = stored(spark.range(5), "discard-test")
    folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
    assert table.count() == 5 and os.path.isdir(os.path.abspath(folder))
    discard(table)
    assert not os.path.exists(os.path.abspath(folder))
