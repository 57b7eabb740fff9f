"""Trips under way, waits, unusual days and feature shifts on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from farebox.operators.drift import NUMBERS, TEXTS, feature_shift
from farebox.operators.features import ml_ready_features
from farebox.operators.flow import next_pickup_after_dropoff, trips_under_way_by_minute, unusual_days_by_zone
from farebox.plans import monitoring
from farebox.plans.tables import curated_trips, taxi_zones
from tests.rows import trip, trips_df


def at(text):
    return dt.datetime.fromisoformat(f"2025-{text}")


def ride(start, end, pickup=1, dropoff=2):
    return trip(tpep_pickup_datetime=at(start), tpep_dropoff_datetime=at(end), PULocationID=pickup, DOLocationID=dropoff)


def test_a_trip_counts_at_the_full_minutes_it_covers(spark):
    rides = [
        ride("03-01 10:00:00", "03-01 10:02:00"),
        ride("03-01 10:00:10", "03-01 10:00:50"),
        ride("03-01 10:00:30", "03-01 10:01:01"),
        ride("03-01 10:05:00", "03-01 10:05:00"),
        ride("03-01 10:06:00", "03-01 09:00:00"),
        ride("03-31 23:59:00", "04-01 00:01:00", pickup=None),
    ]
    found = trips_under_way_by_minute(trips_df(spark, rides)).collect()
    assert {(r.PULocationID, r.minute): r.trips for r in found} == {
        (1, at("03-01 10:00:00")): 1,
        (1, at("03-01 10:01:00")): 2,
        (None, at("03-31 23:59:00")): 1,
        (None, at("04-01 00:00:00")): 1,
    }


def test_next_pickup_may_be_at_once_days_later_or_never(spark):
    rides = [
        ride("03-01 10:00:00", "03-01 10:10:00", 1, 2),
        ride("03-01 10:10:00", "03-01 10:10:00", 2, 3),
        ride("03-01 10:20:00", "03-01 10:40:00", 1, 2),
        ride("03-04 10:40:00", "03-04 10:50:00", 2, 9),
        ride("03-04 10:41:00", "03-04 11:00:00", 2, None),
    ]
    found = next_pickup_after_dropoff(trips_df(spark, rides)).collect()
    assert {(r.LocationID, r.hour): tuple(r)[2:] for r in found} == {(2, 10): (2, 2, 3 * 1440 / 2), (9, 10): (1, 0, None)}


def test_next_pickup_is_found_across_hours_without_going_through_them_again_for_each_dropoff(spark, capsys):
    rides = [
        ride("03-01 09:00:00", "03-01 09:50:00.250000", 1, 2),
        ride("03-01 09:00:00", "03-01 09:55:00", 1, 2),
        ride("03-01 09:52:00.250000", "03-01 09:52:00", 2, 1),
        ride("03-01 11:05:00", "03-01 11:05:00", 2, 1),
        ride("03-01 11:04:00", "03-01 11:30:00", 2, 2),
    ]
    found = next_pickup_after_dropoff(trips_df(spark, rides))
    assert {(r.LocationID, r.hour): tuple(r)[2:] for r in found.collect()} == {(2, 9): (2, 2, (2 + 69) / 2), (2, 11): (1, 0, None)}
    capsys.readouterr()
    found.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()


def test_days_without_pickups_are_unusual_where_many_are_usual(spark):
    day = at("03-03 08:00:00")
    rides = [(day + dt.timedelta(days=d), 1) for d in range(70) if d != 35 for _ in range(8)]
    rides += [(day + dt.timedelta(days=14), 2)] * 5 + [(day + dt.timedelta(days=15), 2)] * 6
    rows = [trip(tpep_pickup_datetime=t, tpep_dropoff_datetime=t, PULocationID=z) for t, z in rides]
    found = unusual_days_by_zone(trips_df(spark, rows)).collect()
    assert sorted((r.PULocationID, r.trip_date, *tuple(r)[2:]) for r in found) == [
        (1, (day + dt.timedelta(days=35)).date(), 0, 8.0, 0.0),
        (2, (day + dt.timedelta(days=15)).date(), 6, 0.0, 0.0),
    ]


def test_feature_shift_equals_a_comparison_value_by_value(spark, sf001):
    found = {(r.trip_month, r.feature): r for r in monitoring.feature_drift_by_month(spark, sf001).collect()}
    kept = ("tpep_pickup_datetime",)
    rows = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001), keep=kept).collect()
    months = {r.tpep_pickup_datetime.date().replace(day=1) for r in rows}
    assert len(found) == 5 * len(months)
    for month in months:
        own = [r for r in rows if r.tpep_pickup_datetime.date().replace(day=1) == month]
        for feature in (*NUMBERS, *TEXTS):
            a, b = Counter(r[feature] for r in own), Counter(r[feature] for r in rows)
            gaps, total = [], 0.0
            for value in sorted(b):
                gap = a[value] / len(own) - b[value] / len(rows)
                total += gap
                gaps.append(abs(total) if feature in NUMBERS else abs(gap))
            expected = max(gaps) if feature in NUMBERS else sum(gaps) / 2
            assert found[month, feature].feature_rows == len(own)
            assert found[month, feature].shift == pytest.approx(expected, abs=1e-12)


def test_no_features_have_no_shift(spark, sf001):
    rows = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001)).limit(0)
    assert feature_shift(rows.selectExpr("*", "DATE'2025-01-01' AS trip_month")).count() == 0
