"""Landing jobs: ingest messages, the raw zone, raw scans and the monthly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators.curate import curate_trips as curate
from farebox.operators.catalog import profile_columns
from farebox.operators.quality import raw_file_audit as audit_files
from farebox.plans.tables import (
    CURATED_TRIPS_CTE_SQL,
    RAW_ALL_YEARS_CTE_SQL,
    TRIP_COLUMN_LIST_SQL,
    TRIP_RECORDS_PRIOR,
    fresh_dir,
    ingest_requests,
    read_table,
    trip_feed,
    trip_records,
)
from farebox.sources import raw_zone
from farebox.sources.ingest import accepted_months
from farebox.sources.ingest import decode_ingest_requests as decode
from farebox.sources.lake import read_curated, write_curated, write_tasks
from farebox.sources.layout import union_conformed

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def decode_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and resolved year, month and file name of every ingest message."""
    return decode(ingest_requests(spark, data_dir))


def land_month(
    spark: SparkSession, data_dir: str, year: int = 2025, month: int = 1, raw: str | None = None
) -> DataFrame:
    """Land one month from the trip feeds into a raw zone; return it read back."""
    raw = raw or f"{fresh_dir(spark, 'raw')}/raw"
    return raw_zone.land_month(spark, trip_feed(spark, data_dir), raw, year, month)


def land_requested_months(spark: SparkSession, data_dir: str, raw: str | None = None) -> DataFrame:
    """Land every month asked for by an accepted message, once each; report landed or missing.

    One aggregation over the feed finds which requested files exist and their
    row counts; the present months are then copied, several at a time.
    """
    raw = raw or f"{fresh_dir(spark, 'raw')}/raw"
    feed = trip_feed(spark, data_dir)
    wanted = sorted(
        (r["year"], r["month"], r["file_name"])
        for r in accepted_months(decode(ingest_requests(spark, data_dir))).collect()
    )
    counts = raw_zone.feed_file_counts(feed, [name for _, _, name in wanted])
    raw_zone.land_months(spark, feed, raw, [(y, m) for y, m, name in wanted if name in counts])
    rows = [
        (y, m, name, "landed", counts[name]) if name in counts else (y, m, name, "missing", 0)
        for y, m, name in wanted
    ]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def scan_raw(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All monthly files of ``year`` as one raw table, with file year and month."""
    return raw_zone.scan_raw(trip_records(spark, data_dir), year)


def scan_raw_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly files of every year, conformed to one layout."""
    return raw_zone.scan_raw_all_years(trip_records(spark, data_dir), read_table(spark, data_dir, TRIP_RECORDS_PRIOR))


def preview_raw(spark: SparkSession, data_dir: str, n: int = 10, year: int = DEFAULT_YEAR) -> DataFrame:
    """A few raw rows of ``year``, all columns."""
    return raw_zone.preview_raw(raw_zone.scan_raw(trip_records(spark, data_dir), year), n)


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file of both feeds: rows, missing pickups, out-of-month and repeated rows."""
    feed = union_conformed(trip_records(spark, data_dir), read_table(spark, data_dir, TRIP_RECORDS_PRIOR))
    return audit_files(feed)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, missing and distinct values and range of every column of every monthly file, as received."""
    return profile_columns(trip_records(spark, data_dir), read_table(spark, data_dir, TRIP_RECORDS_PRIOR))


def refresh_month(
    spark: SparkSession, feed: DataFrame, raw: str, curated_path: str, year: int, month: int
) -> DataFrame:
    """Land ``month`` (replacing it), fill in earlier months missing from the raw zone,
    then rebuild the curated table from months 1 to ``month``; return it read back.

    If the feed has no file for ``month``, nothing is written and the earlier
    table stays.
    """
    year, month = raw_zone.validate_month(year, month)
    if not raw_zone.month_available(feed, year, month):
        raise raw_zone.MonthNotAvailable(f"no source file {raw_zone.month_file_name(year, month)}")
    have = raw_zone.landed_months(spark, raw, year)
    backfill, by_file = [m for m in range(1, month) if m not in have], None
    if backfill:
        by_file = raw_zone.store_by_file(spark, feed, [(year, m) for m in [month, *backfill]])
        available = raw_zone.months_in_feed(raw_zone.stored_file_names(spark, by_file), year)
        backfill = [m for m in backfill if m in available]
    raw_zone.land_months(spark, feed, raw, [(year, m) for m in [month, *backfill]], by_file=by_file)
    months = sorted(m for m in have | {month, *backfill} if m <= month)
    landed = raw_zone.read_raw_months(spark, raw, year, months)
    tasks = write_tasks(spark, *[raw_zone.month_path(raw, year, m) for m in months])
    write_curated(curate(landed, year), curated_path, tasks)
    return read_curated(spark, curated_path)


def monthly_refresh(spark: SparkSession, data_dir: str, month: int = 12, year: int = 2025) -> DataFrame:
    """The monthly workload for ``month`` of ``year`` in a fresh lake."""
    base = fresh_dir(spark, "refresh")
    return refresh_month(spark, trip_records(spark, data_dir), f"{base}/raw", f"{base}/trips_curated", year, month)


# ---------------------------------------------------------------- reference SQL

RAW_2025_SQL = (
    RAW_ALL_YEARS_CTE_SQL
    + "SELECT * EXCLUDE (source_file) FROM raw_all WHERE source_file LIKE 'yellow_tripdata_2025-%'"
)

RAW_ALL_YEARS_SQL = RAW_ALL_YEARS_CTE_SQL + "SELECT * EXCLUDE (source_file) FROM raw_all"

LANDED_JANUARY_2025_SQL = (
    RAW_ALL_YEARS_CTE_SQL
    + f"SELECT {TRIP_COLUMN_LIST_SQL} FROM raw_all WHERE source_file = 'yellow_tripdata_2025-01.parquet'"
)

RAW_FILE_AUDIT_SQL = (
    RAW_ALL_YEARS_CTE_SQL
    + """
, per_file AS (
    SELECT source_file, any_value(year) AS year, any_value(month) AS month, count(*) AS row_count,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickups,
           count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
                              AND NOT (year(tpep_pickup_datetime) = year AND month(tpep_pickup_datetime) = month))
               AS out_of_month_rows,
           min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
    FROM raw_all GROUP BY source_file
),
distinct_rows AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM raw_all) GROUP BY source_file)
SELECT p.source_file, CAST(p.year AS INTEGER) AS year, CAST(p.month AS INTEGER) AS month, p.row_count,
       p.null_pickups, p.out_of_month_rows, CAST(p.row_count - d.n AS BIGINT) AS repeated_rows,
       p.min_pickup, p.max_pickup
FROM per_file p JOIN distinct_rows d ON p.source_file = d.source_file
ORDER BY p.source_file
"""
)

REFRESHED_CURATED_TABLE_SQL = (
    CURATED_TRIPS_CTE_SQL + "SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM curated"
)
