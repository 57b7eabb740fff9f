"""Curation: keep raw trips that pass the eight rules, or explain why not.

``curate_trips`` is a plain filter of comparisons, so Parquet receives it as
pushed filters. ``with_reject_reason`` names the first broken rule; a row has
no reason exactly when ``curate_trips`` keeps it, so curated table and
quarantine split the raw rows without overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR, passes_curation, reject_reason
from farebox.functions.time import DROPOFF, PICKUP
from farebox.schema import TRIP_COLUMNS


def curate_trips(raw: DataFrame, year: int = DEFAULT_YEAR, **limits: float) -> DataFrame:
    """Raw trips passing all rules, the 20 trip columns unchanged, repeated rows kept."""
    return raw.where(passes_curation(year, **limits)).select(*TRIP_COLUMNS)


def with_reject_reason(raw: DataFrame, year: int = DEFAULT_YEAR, **limits: float) -> DataFrame:
    """Add ``reject_reason``: the first rule the row breaks, NULL for a curated row."""
    return raw.withColumn("reject_reason", reject_reason(year, **limits))


def rejected_trips(raw: DataFrame, year: int = DEFAULT_YEAR, **limits: float) -> DataFrame:
    """Rows curation drops, with their trip columns, ``source_file`` and ``reject_reason``."""
    extra = ["source_file"] if "source_file" in raw.columns else []
    return (
        with_reject_reason(raw, year, **limits)
        .where(F.col("reject_reason").isNotNull())
        .select(*TRIP_COLUMNS, *extra, "reject_reason")
    )


BASIC_COLUMNS = (
    ("year", "year"),
    ("month", "month"),
    (PICKUP, "pickup_datetime"),
    (DROPOFF, "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("PULocationID", "pulocationid"),
    ("DOLocationID", "dolocationid"),
    ("RatecodeID", "ratecodeid"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
)


def curate_trips_basic(raw_all_years: DataFrame) -> DataFrame:
    """The looser curation of the deployment notes, over every year.

    Keeps rows with positive distance and passengers (NULL fails) and nothing
    else; renames the times to ``pickup_datetime``/``dropoff_datetime``, lower-
    cases the id columns, and drops ``VendorID`` and ``cbd_congestion_fee``.
    """
    kept = raw_all_years.where((F.col("trip_distance") > 0) & (F.col("passenger_count") > 0))
    return kept.select(*[F.col(src).alias(dst) for src, dst in BASIC_COLUMNS])
