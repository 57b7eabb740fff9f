"""Curation rules on many random rows, against a direct Python statement of them."""

from __future__ import annotations

import datetime as dt
import random

from farebox.operators.curate import curate_trips, with_reject_reason
from tests.rows import trip, trips_df

TIMES = [
    None,
    dt.datetime(2024, 12, 31, 23, 59, 59),
    dt.datetime(2025, 1, 1, 0, 0, 0),
    dt.datetime(2025, 6, 15, 12, 0, 0),
    dt.datetime(2025, 12, 31, 23, 59, 59),
    dt.datetime(2026, 1, 1, 0, 0, 0),
    dt.datetime(2009, 1, 1, 0, 0, 0),
]


def python_reason(r):
    """First broken rule, written directly from the rule list."""
    if r["trip_distance"] is None or r["trip_distance"] <= 0:
        return "distance"
    if r["passenger_count"] is None or not 1 <= r["passenger_count"] <= 6:
        return "passengers"
    if r["fare_amount"] is None or r["fare_amount"] <= 0:
        return "fare"
    if r["total_amount"] is None or r["total_amount"] >= 500:
        return "total"
    if r["tpep_pickup_datetime"] is None:
        return "pickup_missing"
    if r["tpep_dropoff_datetime"] is None:
        return "dropoff_missing"
    if r["tpep_pickup_datetime"].year != 2025:
        return "pickup_year"
    if r["tpep_dropoff_datetime"].year != 2025:
        return "dropoff_year"
    return None


def test_reasons_and_curation_match_the_rules(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        rows.append(
            trip(
                VendorID=i,
                trip_distance=rng.choice([None, -1.0, 0.0, 0.01, 3.2, 6000.0]),
                passenger_count=rng.choice([None, 0.0, 0.5, 1.0, 2.5, 6.0, 6.5, 7.0]),
                fare_amount=rng.choice([None, -5.0, 0.0, 0.01, 12.0]),
                total_amount=rng.choice([None, -20.0, 0.0, 499.99, 500.0, 900.0]),
                tpep_pickup_datetime=rng.choice(TIMES),
                tpep_dropoff_datetime=rng.choice(TIMES),
            )
        )
    df = trips_df(spark, rows)
    got = {r["VendorID"]: r["reject_reason"] for r in with_reject_reason(df).select("VendorID", "reject_reason").collect()}
    expected = {r["VendorID"]: python_reason(r) for r in rows}
    assert got == expected
    kept = {r["VendorID"] for r in curate_trips(df).select("VendorID").collect()}
    assert kept == {k for k, reason in expected.items() if reason is None}
    assert len(kept) > 0 and len(kept) < len(rows)
