"""Jobs that show where and when cabs are needed, over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators import flow, network
from farebox.plans.tables import CURATED_TRIPS_CTE_SQL, curated_trips


def trips_under_way_by_minute(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Curated trips under way at each full minute, per pickup location."""
    return flow.trips_under_way_by_minute(curated_trips(spark, data_dir, year))


def next_pickup_after_dropoff(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How long after a dropoff the next curated trip starts in the same location, per location and hour."""
    return flow.next_pickup_after_dropoff(curated_trips(spark, data_dir, year))


def unusual_days_by_zone(spark: SparkSession, data_dir: str, times: float = 5, year: int = DEFAULT_YEAR) -> DataFrame:
    """Dates on which a location has far more or fewer pickups than usual on that weekday."""
    return flow.unusual_days_by_zone(curated_trips(spark, data_dir, year), times)


def zone_flow_rank(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Locations ranked by how often a cab comes by that takes one curated fare after the other."""
    return network.flow_rank(curated_trips(spark, data_dir, year))


# ---------------------------------------------------------------- reference SQL

TRIPS_UNDER_WAY_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """,
covered AS (
    SELECT PULocationID, unnest(generate_series(
        date_trunc('minute', tpep_pickup_datetime),
        date_trunc('minute', tpep_dropoff_datetime), INTERVAL 1 MINUTE)) AS minute,
        tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b
    FROM curated WHERE a < b
)
SELECT PULocationID, minute, count(*) AS trips FROM covered WHERE a <= minute AND minute < b GROUP BY ALL
"""
)

NEXT_PICKUP_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """,
ends AS (
    SELECT DOLocationID AS LocationID, tpep_dropoff_datetime AS t FROM curated
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime AND DOLocationID IS NOT NULL
),
starts AS (SELECT DISTINCT PULocationID AS LocationID, tpep_pickup_datetime AS s FROM curated)
SELECT ends.LocationID, hour(t) AS hour, count(*) AS dropoffs, count(s) AS followed,
       sum(epoch_us(s) - epoch_us(t)) / 60000000 / nullif(count(s), 0) AS avg_wait_mins
FROM ends ASOF LEFT JOIN starts ON ends.LocationID = starts.LocationID AND t <= s GROUP BY ALL
"""
)

UNUSUAL_DAYS_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """,
dates AS (
    SELECT CAST(unnest(generate_series(min(CAST(tpep_pickup_datetime AS DATE)),
                                       max(CAST(tpep_pickup_datetime AS DATE)), INTERVAL 1 DAY)) AS DATE) AS trip_date
    FROM curated
),
zones AS (SELECT DISTINCT PULocationID FROM curated WHERE PULocationID IS NOT NULL),
daily AS (
    SELECT z.PULocationID, d.trip_date, count(c.tpep_pickup_datetime) AS trips
    FROM zones z CROSS JOIN dates d LEFT JOIN curated c
      ON c.PULocationID = z.PULocationID AND CAST(c.tpep_pickup_datetime AS DATE) = d.trip_date
    GROUP BY ALL
),
usual AS (SELECT *, median(trips) OVER (PARTITION BY PULocationID, dayofweek(trip_date)) AS usual_trips FROM daily),
spreads AS (
    SELECT *, median(abs(trips - usual_trips)) OVER (PARTITION BY PULocationID, dayofweek(trip_date)) AS spread FROM usual
)
SELECT * FROM spreads WHERE abs(trips - usual_trips) > 5 * greatest(spread, 1)
"""
)
