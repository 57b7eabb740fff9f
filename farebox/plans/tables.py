"""Input tables of a data folder and the lake locations derived from it."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR
from farebox.operators.curate import curate_trips
from farebox.session import run_dir, shared_dir
from farebox.sources.layout import union_conformed
from farebox.sources.raw_zone import raw_from_feed

TRIP_RECORDS = "trip_records"
TRIP_RECORDS_PRIOR = "trip_records_prior"
TAXI_ZONES = "taxi_zones"
INGEST_REQUESTS = "ingest_requests"

# Bumped when a stored model's pipeline changes shape, so old models are not reloaded.
MODEL_FORMAT = "v1"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-layout trip feed (one row per trip record, tagged with its monthly file)."""
    return read_table(spark, data_dir, TRIP_RECORDS)


def trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both trip feeds, each conformed to the canonical layout, with ``source_file``."""
    return union_conformed(trip_records(spark, data_dir), read_table(spark, data_dir, TRIP_RECORDS_PRIOR))


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup: LocationID, Borough, Zone, service_zone (ids may repeat)."""
    return read_table(spark, data_dir, TAXI_ZONES)


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inbox of monthly ingest messages: request_id, received_at, body."""
    return read_table(spark, data_dir, INGEST_REQUESTS)


def raw_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The raw table of one year's monthly files."""
    return raw_from_feed(trip_records(spark, data_dir), year)


def curated_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Curated trips computed from the raw files (filters reach the Parquet scan)."""
    return curate_trips(raw_trips(spark, data_dir, year), year)


def data_version(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = (TRIP_RECORDS, TAXI_ZONES)) -> str:
    """Fingerprint of the input tables' files: paths, sizes and modification times.

    Files are listed, never read, and the fingerprint is summed by Spark, so
    only one row reaches the driver however many files a table has.
    """
    paths = [table_path(data_dir, t) for t in tables]
    listing = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = listing.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("bytes"),
        F.sum(F.xxhash64("path", "length", "modificationTime") % 1_000_000_007).alias("mix"),
    ).first()
    return f"{row['files']}-{row['bytes']}-{row['mix']}"


def lake_dir(spark: SparkSession, data_dir: str) -> str:
    """The lake folder for one version of a data folder's tables (holds models and stored tables).

    Stable while the tables are unchanged, so a stored model is found again;
    new or rewritten input files give a new folder, so a model trained on
    other data is never loaded.
    """
    where = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    source = f"{where}|{data_version(spark, data_dir)}"
    key = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/farebox/lake-{MODEL_FORMAT}-{key}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job that writes tables."""
    return run_dir(spark, job)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the input tables registered as views under their own names.
# The fragments below state the raw and curated tables; each job module adds
# the SQL of its own result, used by the tests as an independent statement of
# what the job returns.

TRIP_COLUMN_LIST_SQL = (
    "VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, "
    "store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, "
    "tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee"
)

# Rows of trip_records passing the eight curation rules of 2025.
CURATED_TRIPS_CTE_SQL = f"""
WITH curated AS (
    SELECT {TRIP_COLUMN_LIST_SQL}
    FROM trip_records
    WHERE source_file LIKE 'yellow_tripdata_2025-%'
      AND trip_distance > 0
      AND passenger_count BETWEEN 1 AND 6
      AND fare_amount > 0
      AND total_amount < 500
      AND tpep_pickup_datetime IS NOT NULL
      AND tpep_dropoff_datetime IS NOT NULL
      AND year(tpep_pickup_datetime) = 2025
      AND year(tpep_dropoff_datetime) = 2025
)
"""

# Both trip tables in the canonical layout, with the monthly file name.
RAW_ALL_YEARS_CTE_SQL = r"""
WITH feed AS (
    SELECT CAST(VendorID AS BIGINT) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
           CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
           payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file
    FROM trip_records
    UNION ALL
    SELECT CAST(VendorID AS BIGINT), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
           CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), payment_type, fare_amount, extra,
           mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           airport_fee, CAST(NULL AS DOUBLE), source_file
    FROM trip_records_prior
),
raw_all AS (
    SELECT * EXCLUDE (source_file),
           CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})\.parquet', 1) AS INTEGER) AS year,
           CAST(regexp_extract(source_file, 'yellow_tripdata_(\d{4})-(\d{2})\.parquet', 2) AS INTEGER) AS month,
           source_file
    FROM feed
)
"""
