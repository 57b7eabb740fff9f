"""Build small trip and zone tables for tests, one valid trip changed at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farebox.schema import TRIP_SCHEMA, ZONE_SCHEMA

BASE_PICKUP = dt.datetime(2025, 3, 10, 10, 0, 0)


def trip(**changes) -> dict:
    """A valid 2025 trip of 10 minutes; keyword arguments replace its values."""
    row = {
        "VendorID": 2,
        "tpep_pickup_datetime": BASE_PICKUP,
        "tpep_dropoff_datetime": BASE_PICKUP + dt.timedelta(minutes=10),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1,
        "fare_amount": 12.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 19.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
    }
    row.update(changes)
    return row


def trips_df(spark: SparkSession, rows: list[dict], source_file: str | None = None) -> DataFrame:
    schema = TRIP_SCHEMA
    data = [tuple(r[f.name] for f in TRIP_SCHEMA.fields) for r in rows]
    if source_file is not None:
        schema = T.StructType(TRIP_SCHEMA.fields + [T.StructField("source_file", T.StringType(), False)])
        data = [d + (r.get("source_file", source_file),) for d, r in zip(data, rows, strict=True)]
    return spark.createDataFrame(data, schema)


def zones_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (LocationID, Borough, Zone, service_zone)."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)
