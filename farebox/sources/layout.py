"""Conform monthly files of any layout to the canonical trip columns.

Older files spell some columns differently (``airport_fee``), use narrower or
wider types (``int`` ids, ``bigint`` passengers, ``double`` rate codes) or lack
newer fee columns. Each input is conformed on its own, then inputs are combined
by name, because a merged-schema read fails on bigint against double.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import TRIP_FIELDS

SOURCE_FILE = "source_file"


def conform_trips(df: DataFrame, keep: tuple[str, ...] = (SOURCE_FILE,)) -> DataFrame:
    """Select the canonical trip columns from ``df``, matching names regardless of case.

    Each column is cast to its canonical type; a column the input lacks becomes
    NULL. The casts are ``try_cast``: valid values convert unchanged, and a value
    that cannot (such as a NaN rate code) becomes NULL instead of failing the
    whole scan. Columns named in ``keep`` are carried through when present.
    """
    by_lower = {name.lower(): name for name in df.columns}
    cols = []
    for name, dtype in TRIP_FIELDS:
        found = by_lower.get(name.lower())
        src = F.col(f"`{found}`").try_cast(dtype) if found is not None else F.lit(None).cast(dtype)
        cols.append(src.alias(name))
    for extra in keep:
        found = by_lower.get(extra.lower())
        if found is not None:
            cols.append(F.col(f"`{found}`").alias(extra))
    return df.select(*cols)


def union_conformed(*frames: DataFrame) -> DataFrame:
    """Conform each frame on its own, then stack them by column name."""
    conformed = [conform_trips(f) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), conformed)
