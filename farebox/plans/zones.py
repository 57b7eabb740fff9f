"""Zone jobs: enrichment, the feature table, and zone lookup checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators import enrich, features, quality, reports
from farebox.plans.tables import CURATED_TRIPS_CTE_SQL, curated_trips, fresh_dir, taxi_zones
from farebox.sources.lake import read_ml_ready, write_ml_ready


def enrich_zones(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Curated trips with borough and service zone of both ends."""
    return enrich.enrich_zones(curated_trips(spark, data_dir, year), taxi_zones(spark, data_dir))


def ml_ready_features(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ten model features of plausible curated trips with known boroughs."""
    return features.ml_ready_features(curated_trips(spark, data_dir, year), taxi_zones(spark, data_dir))


def build_ml_ready(spark: SparkSession, data_dir: str, path: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the feature table, replacing it whole; return it read back."""
    path = path or f"{fresh_dir(spark, 'features')}/trips_ml_ready"
    write_ml_ready(ml_ready_features(spark, data_dir, year), path)
    return read_ml_ready(spark, path)


def unmatched_zone_locations(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Location ids of curated trips that the zone lookup lacks or gives no borough."""
    return quality.unmatched_zone_locations(curated_trips(spark, data_dir, year), taxi_zones(spark, data_dir))


def zone_lookup_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ids listed more than once in the zone lookup."""
    return quality.zone_lookup_duplicates(taxi_zones(spark, data_dir))


def borough_revenue_matrix(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs."""
    return reports.borough_revenue_matrix(enrich_zones(spark, data_dir, year))


def hourly_revenue_by_borough(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough and hour of day."""
    return reports.hourly_revenue_by_borough(enrich_zones(spark, data_dir, year))


# ---------------------------------------------------------------- reference SQL

# Curated trips with both ends looked up in the zone table.
ENRICHED_CTE_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
, enriched AS (
    SELECT c.*, pz.Borough AS pickup_borough, pz.service_zone AS pickup_service_zone,
           dz.Borough AS dropoff_borough, dz.service_zone AS dropoff_service_zone
    FROM curated c
    LEFT JOIN taxi_zones pz ON c.PULocationID = pz.LocationID
    LEFT JOIN taxi_zones dz ON c.DOLocationID = dz.LocationID
)
"""
)

ENRICHED_TRIPS_SQL = ENRICHED_CTE_SQL + "SELECT * FROM enriched"

ML_READY_SQL = (
    ENRICHED_CTE_SQL
    + """
SELECT CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(round(passenger_count) AS BIGINT) AS passenger_count,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_mins,
       pickup_borough, dropoff_borough, pickup_service_zone, dropoff_service_zone, total_amount,
       coalesce(trip_distance = 0 AND date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime) <= 60, false)
           AS is_cancellation
FROM enriched
WHERE trip_distance >= 0 AND total_amount > 0 AND total_amount < 300
  AND date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 120
  AND pickup_borough IS NOT NULL AND dropoff_borough IS NOT NULL
"""
)

UNMATCHED_ZONE_LOCATIONS_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
, ends AS (
    SELECT 'pickup' AS role, PULocationID AS LocationID FROM curated
    UNION ALL
    SELECT 'dropoff' AS role, DOLocationID AS LocationID FROM curated
),
counts AS (SELECT role, LocationID, count(*) AS trip_count FROM ends GROUP BY role, LocationID),
lookup AS (SELECT LocationID, count(Borough) AS boroughs FROM taxi_zones GROUP BY LocationID)
SELECT c.role, c.LocationID,
       CASE WHEN l.LocationID IS NULL THEN 'missing' ELSE 'no_borough' END AS issue,
       CAST(c.trip_count AS BIGINT) AS trip_count
FROM counts c LEFT JOIN lookup l ON c.LocationID = l.LocationID
WHERE l.LocationID IS NULL OR l.boroughs = 0
"""
)

ZONE_LOOKUP_DUPLICATES_SQL = """
SELECT LocationID, count(*) AS zone_rows, count(DISTINCT Borough) AS distinct_boroughs
FROM taxi_zones
WHERE LocationID IS NOT NULL
GROUP BY LocationID
HAVING count(*) >= 2
ORDER BY LocationID
"""

BOROUGH_REVENUE_MATRIX_SQL = (
    ENRICHED_CTE_SQL
    + """
SELECT pickup_borough, dropoff_borough, count(*) AS trip_count,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue
FROM enriched
GROUP BY pickup_borough, dropoff_borough
ORDER BY total_revenue DESC
"""
)

HOURLY_REVENUE_BY_BOROUGH_SQL = (
    ENRICHED_CTE_SQL
    + """
, totals AS (
    SELECT pickup_borough, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS hour, count(*) AS trip_count,
           sum(CAST(round(total_amount * 100) AS BIGINT)) AS revenue_cents,
           sum(CAST(round(trip_distance * 100) AS BIGINT)) AS distance_cents, count(trip_distance) AS distance_n
    FROM enriched GROUP BY 1, 2
)
SELECT pickup_borough, hour, trip_count, CAST(revenue_cents AS DOUBLE) / 100 AS total_revenue,
       CAST(CASE WHEN distance_cents < 0 THEN -((-2 * distance_cents + distance_n) // (2 * distance_n))
                 ELSE (2 * distance_cents + distance_n) // (2 * distance_n) END AS DOUBLE) / 100 AS avg_distance
FROM totals ORDER BY pickup_borough NULLS FIRST, hour
"""
)
