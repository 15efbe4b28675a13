"""Deterministic pseudo-random draws, identical in Spark and in SQL engines.

A draw is the first 32 bits of the MD5 of a text key, read as an unsigned
integer and divided by 2**32, so reruns (and other engines) agree exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_draw(*parts: str | Column) -> Column:
    """u in [0, 1) from the lower-case MD5 hex of the concatenated parts."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    digest = F.md5(F.concat(*cols))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def stable_id(*parts: str | Column) -> Column:
    """A 32-hex-digit id derived only from the given parts."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.md5(F.concat_ws("\u001f", *cols))
