"""Curation jobs: the curated table, its quarantine and the rejection summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR, passes_curation
from farebox.functions.time import date_of
from farebox.operators.curate import curate_trips as curate
from farebox.operators.curate import curate_trips_basic as curate_basic
from farebox.operators.curate import rejected_trips, with_reject_reason
from farebox.operators.quality import curation_rejects_by_rule as rejects_by_rule
from farebox.plans.tables import (
    CURATED_TRIPS_CTE_SQL,
    RAW_ALL_YEARS_CTE_SQL,
    TRIP_COLUMN_LIST_SQL,
    TRIP_RECORDS,
    curated_trips,
    fresh_dir,
    lake_dir,
    table_path,
    trip_feed,
    trip_records,
)
from farebox.schema import TRIP_COLUMNS
from farebox.sources.lake import (
    is_complete,
    read_curated,
    read_curated_dates,
    read_deliveries,
    read_quarantine,
    replace_delivery,
    write_curated,
    write_quarantine,
    write_tasks,
)
from farebox.sources.layout import SOURCE_FILE, conform_trips
from farebox.sources.raw_zone import (
    MonthNotAvailable,
    feed_month,
    feed_year,
    month_available,
    month_file_name,
    scan_raw_all_years,
)


def curate_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Raw trips of ``year`` passing the eight curation rules, columns unchanged."""
    return curated_trips(spark, data_dir, year)


def build_curated_trips(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, path: str | None = None
) -> DataFrame:
    """Write the curated table (partitioned by pickup date) and return it read back."""
    path = path or f"{fresh_dir(spark, 'curated')}/trips_curated"
    write_curated(curated_trips(spark, data_dir, year), path, write_tasks(spark, table_path(data_dir, TRIP_RECORDS)))
    return read_curated(spark, path)


def stored_curated(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> str:
    """Folder of the lake's curated table, which is built first if these trips have none yet."""
    path = f"{lake_dir(spark, data_dir)}/trips_curated-{year}"
    if not is_complete(spark, path):
        build_curated_trips(spark, data_dir, year, path)
    return path


def curated_trips_for_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date | str = "2025-03-01",
    end_date: dt.date | str = "2025-03-07",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """The stored curated trips of the date folders in ``[start, end]``; no other folder is read."""
    return read_curated_dates(spark, stored_curated(spark, data_dir, year), start_date, end_date)


def build_deliveries(feed: DataFrame, path: str, year: int = DEFAULT_YEAR, partitions: int | None = None) -> None:
    """Write the curated table of a trip feed so that each trip keeps its monthly file's name."""
    kept = feed_year(conform_trips(feed), year).where(passes_curation(year))
    write_curated(kept.select(*TRIP_COLUMNS, date_of().alias("pickup_date"), SOURCE_FILE), path, partitions)


def replace_corrected_month(
    spark: SparkSession, feed: DataFrame, path: str, month: int, year: int = DEFAULT_YEAR, partitions: int | None = None
) -> DataFrame:
    """Replace a month's faulty trips in the table of :func:`build_deliveries` by those of its corrected file.

    ``feed`` holds the corrected file. A feed without it raises an error and
    leaves the table as it was. Returns the table read back.
    """
    if not month_available(feed, year, month):
        raise MonthNotAvailable(f"no source file {month_file_name(year, month)}")
    corrected = curate(conform_trips(feed_month(feed, year, month)), year)
    replace_delivery(spark, path, month_file_name(year, month), corrected, partitions)
    return read_deliveries(spark, path)


def curate_trips_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The looser curation over the raw files of every year."""
    return curate_basic(scan_raw_all_years(trip_feed(spark, data_dir), view=None))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write curated rows and rejected rows (with the first broken rule); return the quarantine.

    Both tables come from the same raw rows and complementary predicates, so
    every raw row lands in exactly one of them.
    """
    base = fresh_dir(spark, "quarantine")
    feed = feed_year(conform_trips(trip_records(spark, data_dir)), year)
    tasks = write_tasks(spark, table_path(data_dir, TRIP_RECORDS))
    # The raw rows are read and judged once; both tables sample and sort their own part of what that gives.
    # No folders by verdict here: to write those, each task would first sort all that it has read, in memory.
    judged = with_reject_reason(feed, year).select(*TRIP_COLUMNS, SOURCE_FILE, "reject_reason")
    judged.write.parquet(f"{base}/judged")
    judged = spark.read.schema(judged.schema).parquet(f"{base}/judged")
    write_curated(judged.where("reject_reason IS NULL").select(*TRIP_COLUMNS), f"{base}/trips_curated", tasks)
    write_quarantine(judged.where("reject_reason IS NOT NULL"), f"{base}/trips_quarantine", tasks)
    return read_quarantine(spark, f"{base}/trips_quarantine")


def stored_quarantine(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The lake's quarantine table, which is written first if these trips have none yet."""
    path = f"{lake_dir(spark, data_dir)}/trips_quarantine-{year}"
    if not is_complete(spark, path):
        feed = feed_year(conform_trips(trip_records(spark, data_dir)), year)
        write_quarantine(rejected_trips(feed, year), path, write_tasks(spark, table_path(data_dir, TRIP_RECORDS)))
    return read_quarantine(spark, path)


def curation_rejects_by_rule(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rejected rows per monthly file and broken rule, with each file's total rows."""
    return rejects_by_rule(conform_trips(trip_records(spark, data_dir)), year)


# ---------------------------------------------------------------- reference SQL

CURATED_TRIPS_SQL = CURATED_TRIPS_CTE_SQL + "SELECT * FROM curated"

CURATED_TABLE_SQL = (
    CURATED_TRIPS_CTE_SQL + "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM curated"
)

CURATED_FIRST_MARCH_WEEK_SQL = (
    CURATED_TRIPS_CTE_SQL
    + "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM curated "
    + "WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'"
)

CURATED_BASIC_SQL = (
    RAW_ALL_YEARS_CTE_SQL
    + """
SELECT year, month, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       passenger_count, trip_distance, PULocationID AS pulocationid, DOLocationID AS dolocationid,
       RatecodeID AS ratecodeid, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee AS airport_fee
FROM raw_all
WHERE trip_distance > 0 AND passenger_count > 0
"""
)

# First broken curation rule of each 2025 raw row, NULL when it passes.
REJECT_REASON_CTE_SQL = f"""
WITH judged AS (
    SELECT {TRIP_COLUMN_LIST_SQL}, source_file,
           CASE
               WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
               WHEN passenger_count IS NULL OR passenger_count < 1 OR passenger_count > 6 THEN 'passengers'
               WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'fare'
               WHEN total_amount IS NULL OR total_amount >= 500 THEN 'total'
               WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
               WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
               WHEN year(tpep_pickup_datetime) <> 2025 THEN 'pickup_year'
               WHEN year(tpep_dropoff_datetime) <> 2025 THEN 'dropoff_year'
           END AS reject_reason
    FROM trip_records
)
"""

QUARANTINE_SQL = (
    REJECT_REASON_CTE_SQL
    + "SELECT * FROM judged WHERE reject_reason IS NOT NULL AND source_file LIKE 'yellow_tripdata_2025-%'"
)

REJECTS_BY_RULE_SQL = (
    REJECT_REASON_CTE_SQL
    + """
, per_file AS (SELECT source_file, count(*) AS total_rows FROM judged GROUP BY source_file)
SELECT j.source_file, j.reject_reason, CAST(count(*) AS BIGINT) AS rejected_rows,
       CAST(p.total_rows AS BIGINT) AS total_rows
FROM judged j JOIN per_file p ON j.source_file = p.source_file
WHERE j.reject_reason IS NOT NULL
GROUP BY j.source_file, j.reject_reason, p.total_rows
ORDER BY 1, 2
"""
)
