"""Date helpers.  Dates stay strings; only their year prefix is read."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(col: Column | str = "date") -> Column:
    """First four characters of the date as an integer; null for a null date.

    A prefix that is not four digits gives null rather than failing the job.
    """
    c = F.col(col) if isinstance(col, str) else col
    prefix = F.substring(c, 1, 4)
    return F.when(prefix.rlike("^[0-9]{4}$"), prefix.cast("int"))


def year_prefix_matches(col: Column | str, year: int | str) -> Column:
    """True when the date string starts with the four characters of ``year``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.startswith(str(year))
