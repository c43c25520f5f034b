"""Raw visit CSV exports (``year,user_id,business_id``), one text line per row.

The input is a table of lines ``(line_no, file_name, line)``.  Each file's
smallest ``line_no`` is its header.  Other lines are stripped of outer
whitespace and split on every comma; fields are never quoted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER = "year,user_id,business_id"

# Outer whitespace removed from each line, as Python's str.strip() does.
_WS = "\\t-\\r\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"


def strip_outer_whitespace(col: Column) -> Column:
    return F.regexp_replace(col, f"^[{_WS}]+|[{_WS}]+$", "")


def body_lines(lines: DataFrame) -> DataFrame:
    """Lines without each file's header line, stripped; adds ``text`` and ``fields``.

    The header of a file is found with one aggregate per file (a small table,
    one row per file) and removed with an anti-join, so no file is ever
    gathered into one task.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    body = lines.join(headers, ["file_name", "line_no"], "left_anti")
    text = strip_outer_whitespace(F.col("line"))
    return body.withColumn("text", text).withColumn("fields", F.split(F.col("text"), ",", -1))


def read_visit_csv(lines: DataFrame) -> DataFrame:
    """Parsed visits: ``line_no, year, user_id, business_id`` for lines with 3+ fields.

    Blank and shorter lines give no row; fields are kept as exact strings, empty
    ones included.  A header repeated inside a file is an ordinary line here.
    """
    b = body_lines(lines)
    return (
        b.where((F.col("text") != "") & (F.size("fields") >= 3))
        .select(
            "line_no",
            F.col("fields")[0].alias("year"),
            F.col("fields")[1].alias("user_id"),
            F.col("fields")[2].alias("business_id"),
        )
    )


def visits_of_year(lines: DataFrame, year: int | str | None) -> DataFrame:
    """Visits of one year (all years when ``year`` is None) with non-empty ids."""
    v = read_visit_csv(lines)
    v = v.where((F.col("user_id") != "") & (F.col("business_id") != ""))
    if year is not None:
        v = v.where(F.col("year") == str(year))
    return v


def _reason(fields: Column, text: Column) -> Column:
    return (
        F.when(text == "", F.lit("blank"))
        .when(text == HEADER, F.lit("header"))
        .when(F.size(fields) != 3, F.lit("fields"))
        .when(~fields[0].rlike(r"^[0-9]{4}\z"), F.lit("year"))
        .when((fields[1] == "") | (fields[2] == ""), F.lit("empty_id"))
    )


def validate_visit_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split body lines into good visits and a quarantine with the first broken rule.

    Rules, in order: blank, header, fields (not exactly three), year (not four
    ASCII digits), empty_id.  Returns ``(good, bad)`` where good is
    ``line_no, file_name, year, user_id, business_id`` and bad is
    ``line_no, file_name, reason, line``.
    """
    return split_checked_visits(check_visit_lines(lines))


def check_visit_lines(lines: DataFrame) -> DataFrame:
    """Body lines with the first broken rule in ``reason`` (null when usable)."""
    return body_lines(lines).withColumn("reason", _reason(F.col("fields"), F.col("text")))


def split_checked_visits(b: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` from checked visit lines; see :func:`validate_visit_lines`."""
    good = b.where(F.col("reason").isNull()).select(
        "line_no", "file_name",
        F.col("fields")[0].alias("year"),
        F.col("fields")[1].alias("user_id"),
        F.col("fields")[2].alias("business_id"),
    )
    bad = b.where(F.col("reason").isNotNull()).select("line_no", "file_name", "reason", "line")
    return good, bad
