"""Report jobs over the curated trips of a data folder."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators import approx, reports
from farebox.plans.tables import CURATED_TRIPS_CTE_SQL, TRIP_RECORDS, curated_trips, fresh_dir, table_path
from farebox.sources.lake import read_curated, read_curated_dates, write_curated, write_tasks


def fare_per_mile_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per mile of curated trips per pickup hour (a mean of per-trip ratios, unrounded)."""
    return reports.fare_per_mile_by_hour(curated_trips(spark, data_dir))


def fare_per_mile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per mile of curated trips per pickup date, rounded to cents."""
    return reports.fare_per_mile_by_day(curated_trips(spark, data_dir))


def distance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip distance of curated trips per pickup hour, unrounded."""
    return reports.distance_by_hour(curated_trips(spark, data_dir))


def rush_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup hour, to compare volume and earnings across the day."""
    return reports.rush_hour(curated_trips(spark, data_dir))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and summed tips per payment type, largest revenue first."""
    return reports.revenue_by_payment_type(curated_trips(spark, data_dir))


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total and mean earnings per vendor, largest earnings first."""
    return reports.vendor_performance(curated_trips(spark, data_dir))


def tip_percent_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts of the twenty highest tip percentages of the fare, over tipped trips."""
    return reports.tip_percent_distribution(curated_trips(spark, data_dir))


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts by whole minutes of duration, over trips whose dropoff follows the pickup."""
    return reports.duration_distribution(curated_trips(spark, data_dir))


def top_location_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directed pickup-dropoff location pairs with the most curated trips."""
    return reports.top_location_pairs(curated_trips(spark, data_dir))


def location_revenue_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and trips per location pair with more than fifty trips, top hundred by revenue."""
    return reports.location_revenue_matrix(curated_trips(spark, data_dir))


def trip_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips per pickup date."""
    return reports.trip_volume_by_day(curated_trips(spark, data_dir))


def trip_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated trips per pickup month, for the monthly trend."""
    return reports.trip_volume_by_month(curated_trips(spark, data_dir))


def fare_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type, the summed fare, surcharges, fees, tips, tolls and totals."""
    return reports.fare_components(curated_trips(spark, data_dir))


def location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per location, counted once as pickup and once as dropoff."""
    return reports.location_stats(curated_trips(spark, data_dir))


def daily_revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per pickup date and payment type, as a daily trend."""
    return reports.daily_revenue_by_payment_type(curated_trips(spark, data_dir))


def approx_duration_quantiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip duration in seconds per pickup hour."""
    return approx.approx_duration_quantiles_by_hour(curated_trips(spark, data_dir))


def approx_fare_per_mile_median_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fare per mile per pickup hour, a robust companion to the mean."""
    return approx.approx_fare_per_mile_median_by_hour(curated_trips(spark, data_dir))


def approx_distinct_pairs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct pickup-dropoff location pairs served per pickup date."""
    return approx.approx_distinct_pairs_by_day(curated_trips(spark, data_dir))


REPORT_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def refresh_reports(
    spark: SparkSession,
    curated_path: str,
    out: str,
    parallel: int = 4,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Write every dashboard report computed from the stored curated table.

    The curated table is read once: a grouping-sets aggregate totals every
    report key in one pass, and those small totals are kept while the fourteen
    reports are derived and written, several at a time. With ``start_date`` and
    ``end_date`` (inclusive) the reports cover that window and only its date
    folders are read. Returns one row per report with its folder and row count.
    """
    if start_date or end_date:
        curated = read_curated_dates(spark, curated_path, start_date or "0001-01-01", end_date or "9999-12-31")
    else:
        curated = read_curated(spark, curated_path)
    totals = reports.dashboard_totals(curated).persist()
    try:
        outputs = reports.reports_from_totals(totals)

        def write(item: tuple[str, DataFrame]) -> tuple[str, str, int]:
            name, frame = item
            path = f"{out.rstrip('/')}/{name}"
            frame.write.mode("overwrite").parquet(path)
            return name, path, spark.read.parquet(path).count()

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            summary = list(pool.map(write, outputs.items()))
    finally:
        totals.unpersist()
    return spark.createDataFrame(summary, REPORT_SUMMARY_SCHEMA)


def run_all_reports(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Build the curated table once, then refresh every dashboard report from it."""
    base = fresh_dir(spark, "reports")
    curated_path = f"{base}/trips_curated"
    write_curated(
        curated_trips(spark, data_dir, year), curated_path, write_tasks(spark, table_path(data_dir, TRIP_RECORDS))
    )
    return refresh_reports(spark, curated_path, f"{base}/reports").orderBy(F.col("report"))


# ---------------------------------------------------------------- reference SQL


def _cents_sum(column: str) -> str:
    return f"sum(CAST(round({column} * 100) AS BIGINT))"


def _dollars(column: str) -> str:
    """Exact cents sum of ``column`` as a double amount."""
    return f"CAST({_cents_sum(column)} AS DOUBLE) / 100"


def _rounded_mean(column: str) -> str:
    """Exact mean of a two-decimal column, rounded half away from zero to cents."""
    s, n = _cents_sum(column), f"count({column})"
    return (
        f"CAST(CASE WHEN {s} < 0 THEN -((-2 * {s} + {n}) // (2 * {n})) "
        f"ELSE (2 * {s} + {n}) // (2 * {n}) END AS DOUBLE) / 100"
    )


HOUR_SQL = "CAST(hour(tpep_pickup_datetime) AS BIGINT)"
DATE_SQL = "CAST(tpep_pickup_datetime AS DATE)"
FARE_PER_MILE_SQL = "fare_amount / NULLIF(trip_distance, 0)"

FARE_PER_MILE_BY_HOUR_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"SELECT {HOUR_SQL} AS hour, avg({FARE_PER_MILE_SQL}) AS abg_fare_per_mile FROM curated GROUP BY 1 ORDER BY 1"
)

FARE_PER_MILE_BY_DAY_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"SELECT {DATE_SQL} AS trip_date, round(avg({FARE_PER_MILE_SQL}), 2) AS avg_fare_per_mile "
    + "FROM curated GROUP BY 1 ORDER BY 1"
)

DISTANCE_BY_HOUR_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"SELECT {HOUR_SQL} AS hour, avg(trip_distance) AS avg_distance FROM curated GROUP BY 1 ORDER BY 1"
)

RUSH_HOUR_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
SELECT {HOUR_SQL} AS hour, count(*) AS trips, {_dollars("total_amount")} AS total_revenue,
       {_rounded_mean("trip_distance")} AS avg_distance
FROM curated GROUP BY 1 ORDER BY 1
"""
)

REVENUE_BY_PAYMENT_TYPE_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
SELECT payment_type, count(*) AS num_trips, {_dollars("total_amount")} AS total_revenue,
       {_dollars("tip_amount")} AS ag_tip
FROM curated GROUP BY 1 ORDER BY total_revenue DESC
"""
)

VENDOR_PERFORMANCE_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
SELECT VendorID, count(*) AS total_trips, {_dollars("total_amount")} AS total_earning,
       {_rounded_mean("total_amount")} AS avg_earning_per_trip
FROM curated GROUP BY 1 ORDER BY total_earning DESC
"""
)

TIP_PERCENT_DISTRIBUTION_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
SELECT round(tip_amount / NULLIF(fare_amount, 0) * 100, 2) AS tip_percent, count(*) AS trip_count
FROM curated WHERE tip_amount > 0
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT 20
"""
)

DURATION_DISTRIBUTION_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
SELECT date_sub('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_min, count(*) AS trip_count
FROM curated WHERE tpep_dropoff_datetime > tpep_pickup_datetime
GROUP BY 1 ORDER BY 1
"""
)

TOP_LOCATION_PAIRS_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
SELECT PULocationID, DOLocationID, count(*) AS trip_count
FROM curated GROUP BY 1, 2
ORDER BY trip_count DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST LIMIT 10
"""
)

LOCATION_REVENUE_MATRIX_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
SELECT PULocationID, DOLocationID, {_dollars("total_amount")} AS total_revenue, count(*) AS trip_count
FROM curated GROUP BY 1, 2 HAVING count(*) > 50
ORDER BY total_revenue DESC, PULocationID ASC NULLS FIRST, DOLocationID ASC NULLS FIRST LIMIT 100
"""
)

TRIP_VOLUME_BY_DAY_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"SELECT {DATE_SQL} AS trip_date, count(*) AS total_trips FROM curated GROUP BY 1 ORDER BY 1"
)

TRIP_VOLUME_BY_MONTH_SQL = (
    CURATED_TRIPS_CTE_SQL
    + "SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS trip_month, count(*) AS total_trips "
    + "FROM curated GROUP BY 1 ORDER BY 1"
)

FARE_COMPONENTS_SQL = (
    CURATED_TRIPS_CTE_SQL
    + "SELECT payment_type, "
    + ", ".join(
        f"{_dollars(c)} AS {c}"
        for c in (
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "congestion_surcharge",
            "Airport_fee",
            "cbd_congestion_fee",
            "total_amount",
        )
    )
    + " FROM curated GROUP BY 1 ORDER BY 1 NULLS FIRST"
)

LOCATION_STATS_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
, ends AS (
    SELECT 'pickup' AS role, PULocationID AS LocationID, total_amount FROM curated
    UNION ALL
    SELECT 'dropoff' AS role, DOLocationID AS LocationID, total_amount FROM curated
)
SELECT role, LocationID, count(*) AS trip_count, {_dollars("total_amount")} AS total_revenue
FROM ends GROUP BY 1, 2 ORDER BY 1, 2
"""
)

DAILY_REVENUE_BY_PAYMENT_TYPE_SQL = (
    CURATED_TRIPS_CTE_SQL
    + f"""
SELECT {DATE_SQL} AS trip_date, payment_type, count(*) AS num_trips, {_dollars("total_amount")} AS total_revenue,
       {_dollars("tip_amount")} AS tip_total
FROM curated GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
"""
)
