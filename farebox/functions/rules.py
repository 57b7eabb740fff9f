"""The eight curation rules for raw trips.

A raw trip is curated when all rules hold; a NULL in a tested column breaks the
rule. The rules are listed in the order used to name the first broken one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.functions.time import DROPOFF, PICKUP, in_year

DEFAULT_YEAR = 2025
MIN_PASSENGERS = 1
MAX_PASSENGERS = 6
MAX_TOTAL = 500


def curation_rules(
    year: int = DEFAULT_YEAR,
    min_passengers: float = MIN_PASSENGERS,
    max_passengers: float = MAX_PASSENGERS,
    max_total: float = MAX_TOTAL,
) -> list[tuple[str, Column]]:
    """``(reason, holds)`` pairs; ``holds`` is NULL where a tested value is NULL."""
    return [
        ("distance", F.col("trip_distance") > 0),
        ("passengers", F.col("passenger_count").between(min_passengers, max_passengers)),
        ("fare", F.col("fare_amount") > 0),
        ("total", F.col("total_amount") < max_total),
        ("pickup_missing", F.col(PICKUP).isNotNull()),
        ("dropoff_missing", F.col(DROPOFF).isNotNull()),
        ("pickup_year", in_year(PICKUP, year)),
        ("dropoff_year", in_year(DROPOFF, year)),
    ]


def passes_curation(year: int = DEFAULT_YEAR, **limits: float) -> Column:
    """Conjunction of all rules; plain comparisons so Parquet can push them down."""
    return reduce(lambda a, b: a & b, [holds for _, holds in curation_rules(year, **limits)])


def reject_reason(year: int = DEFAULT_YEAR, **limits: float) -> Column:
    """Name of the first rule a row breaks, or NULL when the row passes them all."""
    expr = None
    for reason, holds in curation_rules(year, **limits):
        broken = ~F.coalesce(holds, F.lit(False))
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr
