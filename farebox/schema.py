"""Canonical column layouts of the trip lake.

Every table the jobs write or read back is declared here once, so readers never
infer types from files and every monthly file is conformed to one layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of a trip record, in file order, with their canonical types.
TRIP_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
)

TRIP_COLUMNS: tuple[str, ...] = tuple(name for name, _ in TRIP_FIELDS)

TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

# Raw table: the trip columns plus the year and month named by the monthly file.
RAW_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField("year", T.IntegerType(), True), T.StructField("month", T.IntegerType(), True)]
)

# Curated table: the trip columns plus the pickup date it is partitioned by.
CURATED_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("pickup_date", T.DateType(), True)])

# Curated table that also keeps the monthly file each trip arrived in.
DELIVERED_SCHEMA = T.StructType(CURATED_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])

# The charge columns of a trip, summed by the fare-components report.
CHARGE_COLUMNS: tuple[str, ...] = (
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

# Zone lookup columns the lake uses.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)

# Model feature table.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("passenger_count", T.LongType(), True),
        T.StructField("pickup_hour", T.LongType(), True),
        T.StructField("trip_duration_mins", T.LongType(), True),
        T.StructField("pickup_borough", T.StringType(), True),
        T.StructField("dropoff_borough", T.StringType(), True),
        T.StructField("pickup_service_zone", T.StringType(), True),
        T.StructField("dropoff_service_zone", T.StringType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("is_cancellation", T.BooleanType(), True),
    ]
)
FEATURE_COLUMNS: tuple[str, ...] = tuple(f.name for f in FEATURE_SCHEMA.fields)
