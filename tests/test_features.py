"""Zone enrichment and the feature table, on hand-built rows."""

from __future__ import annotations

import datetime as dt

from farebox.operators.enrich import enrich_zones
from farebox.operators.features import derive_features, ml_ready_features
from tests.rows import BASE_PICKUP, trip, trips_df, zones_df

ZONES = [
    (1, "Harborview", "A", "Core Zone"),
    (2, "Oakridge", "B", "Ring Zone"),
    (3, None, "C", "N/A"),
    (4, "Skyport", "D", None),
    (5, "Stonebay", "E (old)", "Ring Zone"),
    (5, "Stonebay", "E", "Ring Zone"),
]


def after(seconds: int) -> dt.datetime:
    return BASE_PICKUP + dt.timedelta(seconds=seconds)


def features(spark, rows):
    return ml_ready_features(trips_df(spark, rows), zones_df(spark, ZONES))


def test_duration_bounds_are_whole_elapsed_minutes(spark):
    rows = [trip(tpep_dropoff_datetime=after(s)) for s in (59, 60, 7259, 7260)]
    out = sorted(r["trip_duration_mins"] for r in features(spark, rows).collect())
    assert out == [1, 120]


def test_elapsed_not_clock_minutes(spark):
    start = dt.datetime(2025, 3, 10, 10, 0, 50)
    row = trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(seconds=20))
    assert derive_features(enrich_zones(trips_df(spark, [row]), zones_df(spark, ZONES))).first()[
        "trip_duration_mins"
    ] == 0
    assert features(spark, [row]).count() == 0


def test_total_bounds(spark):
    out = sorted(r["total_amount"] for r in features(spark, [trip(total_amount=v) for v in (0.0, 0.01, 299.99, 300.0)]).collect())
    assert out == [0.01, 299.99]


def test_cancellation_flag_on_uncurated_rows(spark):
    rows = [trip(trip_distance=0.0, tpep_dropoff_datetime=after(s)) for s in (60, 61)]
    got = features(spark, rows).collect()
    assert [r["trip_duration_mins"] for r in got] == [1, 1]
    assert sorted(r["is_cancellation"] for r in got) == [False, True]


def test_fractional_passengers_round_half_away(spark):
    assert features(spark, [trip(passenger_count=2.5)]).first()["passenger_count"] == 3


def test_unknown_and_null_zones(spark):
    rows = [trip(PULocationID=99), trip(PULocationID=3), trip(PULocationID=4), trip(PULocationID=None)]
    enriched = enrich_zones(trips_df(spark, rows), zones_df(spark, ZONES)).collect()
    assert len(enriched) == 4
    by_pu = {r["PULocationID"]: r for r in enriched}
    assert by_pu[99]["pickup_borough"] is None and by_pu[None]["pickup_borough"] is None
    assert by_pu[3]["pickup_borough"] is None and by_pu[3]["pickup_service_zone"] == "N/A"
    kept = features(spark, rows).collect()
    assert len(kept) == 1 and kept[0]["pickup_borough"] == "Skyport" and kept[0]["pickup_service_zone"] is None


def test_duplicate_zone_ids_multiply_rows(spark):
    rows = [trip(PULocationID=5, DOLocationID=5)]
    assert enrich_zones(trips_df(spark, rows), zones_df(spark, ZONES)).count() == 4


def test_zone_text_copied_exactly(spark):
    zones = [(1, " harbor View ", "A", "core zone"), (2, "Oakridge", "B", "Ring Zone")]
    out = enrich_zones(trips_df(spark, [trip()]), zones_df(spark, zones)).first()
    assert out["pickup_borough"] == " harbor View " and out["pickup_service_zone"] == "core zone"


def test_elapsed_time_ignores_daylight_saving_of_the_session_zone(spark):
    from farebox.functions.time import elapsed_minutes

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trip = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS a, timestamp_ntz'2025-03-09 03:10:00' AS b")
        assert trip.select(elapsed_minutes("a", "b"), elapsed_minutes("b", "a")).first()[:] == (40, -40)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
