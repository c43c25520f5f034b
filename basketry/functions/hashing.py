"""Portable hashing of strings.

``h(k)`` is the first eight hex digits of the MD5 of ``k``'s UTF-8 bytes,
read as an unsigned 32-bit integer.  Unlike Spark's own ``hash`` it is the
same in every engine and language, so a placement computed here can be
checked elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(col: Column | str) -> Column:
    """h(k) as a bigint in [0, 2^32)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")


def hash_bucket(col: Column | str, n: int) -> Column:
    """h(k) mod n; h is non-negative, so plain modulo is enough."""
    return portable_hash(col) % F.lit(int(n))
