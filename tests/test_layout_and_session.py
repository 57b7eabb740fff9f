"""Layout conforming, the shared folder, the command-line runner and continuous streams."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from farebox import __main__ as cli
from farebox.operators.curate import curate_trips
from farebox.plans.tables import raw_trips, trip_records
from farebox.schema import TRIP_FIELDS
from farebox.session import shared_dir
from farebox.sources import raw_zone
from farebox.sources.layout import conform_trips, union_conformed
from farebox.streaming.ingest import start_ingest
from farebox.streaming.running import start_rush_hour


def test_conform_matches_names_regardless_of_case_and_fills_missing(spark):
    old = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 3, 4), 2, 2.0, 7, 8, 1.75, "yellow_tripdata_2024-01.parquet")],
        "vendorid int, TPEP_PICKUP_DATETIME timestamp_ntz, passenger_count bigint, ratecodeid double, "
        "PULocationID int, DOLocationID int, airport_fee double, source_file string",
    )
    out = conform_trips(old)
    assert [(f.name, f.dataType) for f in out.schema.fields[:20]] == list(TRIP_FIELDS)
    row = out.first()
    assert row["VendorID"] == 1 and row["RatecodeID"] == 2 and row["passenger_count"] == 2.0
    assert row["Airport_fee"] == 1.75 and row["cbd_congestion_fee"] is None and row["fare_amount"] is None
    assert row["tpep_pickup_datetime"] == dt.datetime(2024, 1, 2, 3, 4)
    assert out.columns[-1] == "source_file"


def test_union_of_layouts_keeps_every_row(spark, sf001):
    prior = spark.read.parquet(f"{sf001}/trip_records_prior.parquet")
    both = union_conformed(trip_records(spark, sf001), prior)
    assert both.count() == trip_records(spark, sf001).count() + prior.count()


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = shared_dir(spark)
    if configured:
        assert folder == configured.rstrip("/")
    assert folder


def test_command_line_runs_a_job(sf001, capsys):
    cli.main(["rush_hour", sf001, "--show", "3"])
    out = capsys.readouterr().out
    assert "total_revenue" in out and "only showing top 3 rows" in out


def test_command_line_writes_a_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="farebox-cli-") + "/vendors"
    cli.main(["vendor_performance", sf001, "--out", out])
    assert spark.read.parquet(out).count() >= 1


def test_continuous_streams_pick_up_new_months(spark, sf001):
    base = tempfile.mkdtemp(prefix="farebox-live-")
    raw, out, checkpoint = f"{base}/raw", f"{base}/out", f"{base}/checkpoint"
    hourly_out, hourly_checkpoint = f"{base}/hourly", f"{base}/hourly_checkpoint"
    feed = trip_records(spark, sf001)
    raw_zone.land_month(spark, feed, raw, 2025, 1)
    ingest = start_ingest(spark, raw, out, checkpoint, every="1 second")
    hourly = start_rush_hour(spark, raw, hourly_out, hourly_checkpoint, every="1 second")
    try:
        ingest.processAllAvailable()
        hourly.processAllAvailable()
        raw_zone.land_month(spark, feed, raw, 2025, 2)
        ingest.processAllAvailable()
        hourly.processAllAvailable()
    finally:
        ingest.stop()
        hourly.stop()
    expected = curate_trips(raw_trips(spark, sf001).where(F.col("month") <= 2))
    assert spark.read.parquet(out).count() == expected.count()
    assert spark.read.parquet(hourly_out).agg(F.sum("trips")).first()[0] == expected.count()


def test_unconvertible_values_become_null_instead_of_failing(spark):
    # Made-up older-layout row with a NaN rate code, as a broken meter might send.
    old = spark.createDataFrame([(float("nan"), 3.0)], "RatecodeID double, trip_distance double")
    row = conform_trips(old).first()
    assert row["RatecodeID"] is None and row["trip_distance"] == 3.0
