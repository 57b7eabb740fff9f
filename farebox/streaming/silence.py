"""Alerts for vendors whose trips stop coming, kept right while late trips arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR
from farebox.functions.time import PICKUP, date_of, hour_of
from farebox.operators.curate import curate_trips
from farebox.streaming.ingest import raw_month_stream
from farebox.streaming.running import run_totals


def active_hours(trips: DataFrame) -> DataFrame:
    """The first and last pickup of each vendor in every clock hour with any."""
    known = trips.where("VendorID IS NOT NULL")
    return known.groupBy("VendorID", date_of().alias("date"), hour_of().alias("hour")).agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))


def silences(active: DataFrame, hours: float = 6) -> DataFrame:
    """Stretches of more than ``hours`` (one at least) between successive pickups of a vendor, from its active hours.

    The last one is open (``silent_until`` is NULL) if other vendors have gone
    on that much longer. Time within an hour is never silent, so the hours'
    first and last pickups say all.
    """
    if hours < 1:
        raise ValueError("hours must be 1 or more")
    in_order = Window.partitionBy("VendorID").orderBy("first")
    # Few rows: one for each vendor and hour with trips.
    latest = F.max("last").over(Window.partitionBy())
    gaps = active.select(
        "VendorID", F.col("last").alias("silent_from"), F.lead("first").over(in_order).alias("silent_until"), latest.alias("latest")
    )
    elapsed = (F.coalesce("silent_until", "latest") - F.col("silent_from")).cast("interval second").cast("decimal(18,6)")
    return (
        gaps.withColumn("seconds", elapsed)
        .where(F.col("seconds") > F.lit(hours) * 3600)
        .select("VendorID", "silent_from", "silent_until", (F.col("seconds").cast("double") / 3600).alias("silent_hours"))
    )


def feed_silence_alerts(
    spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR, hours: float = 6
) -> DataFrame:
    """Bring the alerts at ``out`` up to date with the monthly files that have arrived, and return them.

    The stream keeps the vendors' active hours as its state. Every batch writes
    all alerts anew, so late trips withdraw or shorten those they disprove.
    """
    active = active_hours(curate_trips(raw_month_stream(spark, raw, year), year))
    run_totals(active, out, checkpoint, lambda batch: silences(batch, hours))
    return spark.read.parquet(out)
