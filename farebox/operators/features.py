"""The model feature table derived from zone-enriched curated trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import elapsed_minutes, elapsed_seconds, hour_of
from farebox.operators.enrich import enrich_zones
from farebox.schema import FEATURE_COLUMNS

MIN_DURATION_MINS = 1
MAX_DURATION_MINS = 120
MAX_TOTAL = 300
CANCELLATION_MAX_SECS = 60


def derive_features(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ten feature columns of each enriched trip, before any filter.

    Passenger counts are rounded half away from zero before the integer cast
    (2.5 riders become 3); ``is_cancellation`` flags zero-distance trips of at
    most a minute. Trip columns named in ``keep`` follow.
    """
    minutes = elapsed_minutes()
    return enriched.select(
        F.col("trip_distance").try_cast("double").alias("trip_distance"),
        F.round(F.col("passenger_count")).try_cast("long").alias("passenger_count"),
        hour_of().alias("pickup_hour"),
        minutes.alias("trip_duration_mins"),
        "pickup_borough",
        "dropoff_borough",
        "pickup_service_zone",
        "dropoff_service_zone",
        "total_amount",
        (
            F.coalesce(
                (F.col("trip_distance") == 0) & (elapsed_seconds() <= CANCELLATION_MAX_SECS), F.lit(False)
            )
        ).alias("is_cancellation"),
        *keep,
    )


def ml_ready_features(
    trips: DataFrame,
    zones: DataFrame,
    min_duration: int = MIN_DURATION_MINS,
    max_duration: int = MAX_DURATION_MINS,
    max_total: float = MAX_TOTAL,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Features of plausible curated trips whose boroughs are known at both ends.

    Keeps distance >= 0, 0 < total < 300, duration 1 to 120 minutes and
    non-NULL boroughs; NULL service zones stay. Repeated trips stay. Trip
    columns named in ``keep`` follow the features.
    """
    features = derive_features(enrich_zones(trips, zones), keep)
    return features.where(
        (F.col("trip_distance") >= 0)
        & (F.col("total_amount") > 0)
        & (F.col("total_amount") < max_total)
        & F.col("trip_duration_mins").between(min_duration, max_duration)
        & F.col("pickup_borough").isNotNull()
        & F.col("dropoff_borough").isNotNull()
    ).select(*FEATURE_COLUMNS, *keep)
