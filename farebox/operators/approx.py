"""Approximate per-group summaries that stay cheap at any scale.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``). Both are
partial aggregates with a fixed-size state per group, so no group's values are
ever gathered in one place, however hot the group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import date_of, elapsed_seconds, hour_of
from farebox.operators.ordering import small_sorted
from farebox.operators.reports import fare_per_mile, row_count

# Sketch accuracy: rank error at most 1/10000 of the group, far inside 1%.
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1% keeps errors well inside 5%.
DISTINCT_RSD = 0.01
# Stored sketches have two to this power registers: a standard error of 0.8 %, and 16 KB at most.
PAIR_SKETCH_BITS = 14


def approx_duration_quantiles_by_hour(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup hour: trips and the 50th, 90th and 99th percentile duration in seconds."""
    q = F.percentile_approx(elapsed_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        curated.groupBy(hour_of().alias("hour"))
        .agg(row_count().alias("trips"), q.alias("_q"))
        .select(
            "hour",
            "trips",
            F.col("_q")[0].cast("long").alias("p50_secs"),
            F.col("_q")[1].cast("long").alias("p90_secs"),
            F.col("_q")[2].cast("long").alias("p99_secs"),
        )
        .transform(small_sorted, "hour")
    )


def approx_fare_per_mile_median_by_hour(curated: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup hour: count of fare-per-mile ratios and their approximate median."""
    ratio = fare_per_mile()
    return (
        curated.groupBy(hour_of().alias("hour"))
        .agg(
            F.count(ratio).alias("ratios"),
            F.percentile_approx(ratio, 0.5, accuracy).alias("median_fare_per_mile"),
        )
        .transform(small_sorted, "hour")
    )


def approx_distinct_pairs_by_day(curated: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup date: trips and the estimated number of distinct directed location pairs."""
    pair = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.struct("PULocationID", "DOLocationID"),
    )
    return (
        curated.groupBy(date_of().alias("trip_date"))
        .agg(row_count().alias("trips"), F.approx_count_distinct(pair, rsd).alias("distinct_pairs"))
        .transform(small_sorted, "trip_date")
    )


def daily_pair_sketches(curated: DataFrame) -> DataFrame:
    """Per pickup date: trips and a mergeable sketch of the directed location pairs, unknown locations left out."""
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(), F.xxhash64("PULocationID", "DOLocationID"))
    return curated.groupBy(date_of().alias("trip_date")).agg(
        row_count().alias("trips"), F.hll_sketch_agg(pair, F.lit(PAIR_SKETCH_BITS)).alias("pairs")
    )


def distinct_pairs_between(sketches: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Trips and estimated distinct location pairs of each range of dates, both ends included, from daily sketches.

    Ranges may overlap; one without trips gives no row.
    """
    wanted = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in dict.fromkeys(ranges)])
    covering = F.filter(wanted, lambda r: F.col("trip_date").between(r["first_date"], r["last_date"]))
    return (
        sketches.select("trips", "pairs", F.inline(covering))
        .groupBy("first_date", "last_date")
        .agg(
            F.sum("trips").alias("trips"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("pairs")), F.lit(0)).alias("distinct_pairs"),
        )
        .transform(small_sorted, "first_date", "last_date")
    )
