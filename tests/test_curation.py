"""Curation rules, the quarantine split and the looser variant, on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.curate import curate_trips, curate_trips_basic, rejected_trips, with_reject_reason
from farebox.plans.curation import build_deliveries, replace_corrected_month
from farebox.sources.raw_zone import MonthNotAvailable, with_file_year_month
from tests.rows import trip, trips_df


def kept(spark, field, values):
    rows = [trip(**{field: v}) for v in values]
    out = curate_trips(trips_df(spark, rows)).select(field).collect()
    return sorted((r[0] for r in out), key=lambda v: (v is None, v))


def test_passenger_bounds(spark):
    assert kept(spark, "passenger_count", [0.0, 1.0, 2.5, 6.0, 7.0, None]) == [1.0, 2.5, 6.0]


def test_distance_and_fare_must_be_positive(spark):
    assert kept(spark, "trip_distance", [0.0, 0.01, None, -1.0]) == [0.01]
    assert kept(spark, "fare_amount", [0.0, 0.01, None, -3.0]) == [0.01]


def test_total_upper_bound_only(spark):
    assert kept(spark, "total_amount", [-1.0, 0.0, 499.99, 500.0, None]) == [-1.0, 0.0, 499.99]


def test_times_present_and_in_year(spark):
    t = dt.datetime
    rows = [
        trip(tpep_pickup_datetime=t(2025, 12, 31, 23, 55), tpep_dropoff_datetime=t(2026, 1, 1, 0, 5)),
        trip(tpep_pickup_datetime=t(2024, 12, 31, 23, 55), tpep_dropoff_datetime=t(2025, 1, 1, 0, 5)),
        trip(tpep_pickup_datetime=None),
        trip(tpep_dropoff_datetime=None),
        trip(tpep_pickup_datetime=t(2025, 1, 1, 0, 0), tpep_dropoff_datetime=t(2025, 12, 31, 23, 59, 59)),
    ]
    out = curate_trips(trips_df(spark, rows)).collect()
    assert len(out) == 1 and out[0]["tpep_pickup_datetime"] == t(2025, 1, 1, 0, 0)


def test_repeated_rows_and_reversed_times_kept(spark):
    reversed_trip = trip(tpep_dropoff_datetime=dt.datetime(2025, 3, 10, 9, 0))
    out = curate_trips(trips_df(spark, [trip(), trip(), reversed_trip]))
    assert out.count() == 3


def test_curation_is_idempotent(spark, sf001):
    from farebox.plans.tables import raw_trips

    once = curate_trips(raw_trips(spark, sf001))
    twice = curate_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_reject_reason_is_first_broken_rule(spark):
    rows = [
        trip(trip_distance=0.0, passenger_count=0.0),
        trip(passenger_count=None, fare_amount=0.0),
        trip(fare_amount=-1.0, total_amount=900.0),
        trip(total_amount=None),
        trip(tpep_pickup_datetime=None, tpep_dropoff_datetime=None),
        trip(tpep_dropoff_datetime=None),
        trip(tpep_pickup_datetime=dt.datetime(2024, 5, 1), tpep_dropoff_datetime=dt.datetime(2026, 1, 1)),
        trip(tpep_dropoff_datetime=dt.datetime(2026, 1, 1)),
        trip(),
    ]
    reasons = [r["reject_reason"] for r in with_reject_reason(trips_df(spark, rows)).collect()]
    assert reasons == [
        "distance",
        "passengers",
        "fare",
        "total",
        "pickup_missing",
        "dropoff_missing",
        "pickup_year",
        "dropoff_year",
        None,
    ]


def test_every_raw_row_lands_once(spark, odd):
    from farebox.plans.tables import raw_trips, trip_records

    raw = raw_trips(spark, odd)
    feed = with_file_year_month(trip_records(spark, odd)).where(F.col("year") == 2025)
    curated = curate_trips(raw)
    rejected = rejected_trips(feed).drop("source_file", "reject_reason")
    both = curated.unionByName(rejected)
    raw_rows = raw.drop("year", "month")
    assert both.count() == raw_rows.count()
    assert raw_rows.exceptAll(both).count() == 0


def test_basic_curation_is_looser(spark):
    rows = [trip(passenger_count=7.0), trip(fare_amount=-5.0), trip(passenger_count=0.0), trip(trip_distance=None)]
    raw = with_file_year_month(trips_df(spark, rows, source_file="yellow_tripdata_2024-02.parquet"))
    out = curate_trips_basic(raw).collect()
    assert len(out) == 2
    assert out[0]["year"] == 2024 and out[0]["month"] == 2
    assert "VendorID" not in out[0].asDict() and "pulocationid" in out[0].asDict()


def test_a_corrected_file_replaces_only_its_own_trips(spark, tmp_path):
    march, april = "yellow_tripdata_2025-03.parquet", "yellow_tripdata_2025-04.parquet"

    def on(day, **changes):
        start = dt.datetime(2025, 3, day, 9)
        return trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=5), **changes)

    others = [on(3, source_file=april), on(3, source_file=april), on(9, source_file=april)]
    faulty = [on(3), on(4, VendorID=1)]
    correct = [on(2), on(2), on(3, VendorID=6), on(5, trip_distance=0.0)]
    path = str(tmp_path / "table")
    build_deliveries(trips_df(spark, others + faulty, march), path)
    untouched = sorted((tmp_path / "table" / "pickup_date=2025-03-09").iterdir())
    feed = trips_df(spark, correct, march)
    for _ in range(2):
        rows = replace_corrected_month(spark, feed, path, 3).collect()
        assert sorted((r.pickup_date.day, r.VendorID, r.source_file) for r in rows) == [
            (2, 2, march), (2, 2, march), (3, 2, april), (3, 2, april), (3, 6, march), (9, 2, april),
        ]
    assert sorted((tmp_path / "table" / "pickup_date=2025-03-09").iterdir()) == untouched
    with pytest.raises(MonthNotAvailable):
        replace_corrected_month(spark, feed, path, 5)
