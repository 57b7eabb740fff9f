"""Streaming jobs equal their batch counterparts across restarts and late files."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from farebox.operators import reports
from farebox.operators.curate import curate_trips
from farebox.plans import monitoring
from farebox.plans.tables import raw_trips, trip_records
from farebox.sources import raw_zone
from farebox.streaming import running
from farebox.streaming.ingest import ingest_new_months
from farebox.streaming.once import append_new_trips, read_trips_once, stream_trips_once
from farebox.streaming.silence import active_hours, feed_silence_alerts, silences
from tests.rows import trip, trips_df


def lake():
    base = tempfile.mkdtemp(prefix="farebox-stream-")
    return f"{base}/raw", f"{base}/out", f"{base}/checkpoint"


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_equals_batch_curation_across_restarts(spark, sf001):
    raw, out, checkpoint = lake()
    feed = trip_records(spark, sf001)
    for months in ((1, 2), (3,), ()):
        for m in months:
            raw_zone.land_month(spark, feed, raw, 2025, m)
        result = ingest_new_months(spark, raw, out, checkpoint)
    expected = curate_trips(raw_trips(spark, sf001).where(F.col("month") <= 3))
    assert same_rows(result.drop("pickup_date"), expected)
    assert result.where(F.col("pickup_date") != F.to_date("tpep_pickup_datetime")).count() == 0


def test_running_totals_survive_restarts(spark, sf001):
    raw, out, checkpoint = lake()
    raw_h, out_h, checkpoint_h = lake()
    feed = trip_records(spark, sf001)
    for months in ((1, 2), (3, 4), ()):
        for m in months:
            raw_zone.land_month(spark, feed, raw, 2025, m)
            raw_zone.land_month(spark, feed, raw_h, 2025, m)
        daily = running.stream_trip_volume_by_day(spark, raw, out, checkpoint)
        hourly = running.stream_rush_hour(spark, raw_h, out_h, checkpoint_h)
    curated = curate_trips(raw_trips(spark, sf001).where(F.col("month") <= 4))
    assert daily.collect() == reports.trip_volume_by_day(curated).collect()
    assert hourly.collect() == reports.rush_hour(curated).collect()


def test_trips_are_stored_once_however_late_their_copies_come(spark, sf001):
    raw, out, checkpoint = lake()
    feed = trip_records(spark, sf001)
    # March brings all of January's trips again, beside its own.
    again = raw_zone.feed_month(feed, 2025, 1).withColumn("source_file", F.lit(raw_zone.month_file_name(2025, 3)))
    feed = feed.unionByName(again)
    for months in ((1, 2), (3,), ()):
        for m in months:
            raw_zone.land_month(spark, feed, raw, 2025, m)
        found = stream_trips_once(spark, raw, out, checkpoint)
    expected = monitoring.deduplicate_curated_trips(spark, sf001).where(F.col("first_file") <= raw_zone.month_file_name(2025, 3))
    expected = expected.withColumn("pickup_date", F.to_date("tpep_pickup_datetime")).select(*found.columns)
    assert same_rows(found, expected)


def test_a_batch_that_was_stored_in_part_is_completed(spark, sf001):
    _, out, _ = lake()
    trips = curate_trips(raw_trips(spark, sf001)).withColumn("first_file", F.lit("a"))
    append_new_trips(trips.where("PULocationID % 2 = 0"), out)
    for _ in range(2):
        append_new_trips(trips, out)
    assert same_rows(read_trips_once(spark, out).drop("pickup_date", "first_file"), trips.drop("first_file").distinct())


def test_copies_of_stored_trips_are_found_whatever_their_values(spark):
    _, out, _ = lake()
    rows = [
        trip(),
        trip(cbd_congestion_fee=None, store_and_fwd_flag=None, VendorID=None),
        trip(tip_amount=float("nan")),
        trip(tolls_amount=-0.0, store_and_fwd_flag=""),
    ]
    append_new_trips(trips_df(spark, rows[:3] + rows[:1]).withColumn("first_file", F.lit("b")), out)
    # The trips of the first batch come again, beside one that is new and comes twice from two files.
    later = trips_df(spark, rows).withColumn("first_file", F.lit("d")).union(trips_df(spark, rows[3:]).withColumn("first_file", F.lit("c")))
    append_new_trips(later, out)
    append_new_trips(later.limit(0), out)
    assert sorted(r.first_file for r in read_trips_once(spark, out).collect()) == ["b", "b", "b", "c"]


def test_new_and_stored_trips_are_matched_without_a_join(spark, tmp_path, monkeypatch):
    out, plans = str(tmp_path / "once"), []
    trips = trips_df(spark, [trip(), trip(VendorID=1)]).withColumn("first_file", F.lit("a"))
    append_new_trips(trips.limit(1), out)
    hint = type(trips).hint

    def noted(rows, *args):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return hint(rows, *args)

    monkeypatch.setattr(type(trips), "hint", noted)
    append_new_trips(trips, out)
    assert len(plans) == 1 and "Join" not in plans[0] and plans[0].count("Exchange") == 1
    assert read_trips_once(spark, out).count() == 2


def test_silences_are_corrected_by_late_trips(spark):
    raw, out, checkpoint = lake()

    def ride(vendor, day, hour, minute=0):
        at = dt.datetime(2025, 3, day, hour, minute)
        return trip(VendorID=vendor, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=5))

    months = [
        [ride(1, 1, 0), ride(1, 1, 6), ride(1, 1, 12, 1), ride(1, 2, 0), ride(2, 1, 3), ride(None, 5, 0)],
        [ride(1, 1, 18), ride(2, 1, 3), ride(2, 2, 3, 30)],
    ]
    found = []
    for month, rows in enumerate(months, 1):
        trips_df(spark, rows).write.parquet(f"{raw}/{raw_zone.month_file_name(2025, month)}")
        alerts = feed_silence_alerts(spark, raw, out, checkpoint).collect()
        found.append(sorted((r.VendorID, r.silent_from.hour, r.silent_until and r.silent_until.hour, round(r.silent_hours, 3)) for r in alerts))
    assert found == [
        [(1, 6, 12, 6.017), (1, 12, 0, 11.983), (2, 3, None, 21.0)],
        [(1, 6, 12, 6.017), (2, 3, 3, 24.5)],
    ]


def test_silences_equal_a_scan_of_all_pickups(spark, sf001):
    trips = curate_trips(raw_trips(spark, sf001))
    times, expected = {}, set()
    for r in trips.where("VendorID IS NOT NULL").select("VendorID", "tpep_pickup_datetime").distinct().collect():
        times.setdefault(r[0], []).append(r[1])
    latest = max(max(t) for t in times.values())
    for vendor, own in times.items():
        own.sort()
        for a, b in zip(own, [*own[1:], None], strict=True):
            hours = ((b or latest) - a).total_seconds() / 3600
            if hours > 6:
                expected.add((vendor, a, b, round(hours, 6)))
    found = silences(active_hours(trips)).collect()
    assert {(*tuple(r)[:3], round(r.silent_hours, 6)) for r in found} == expected and len(found) == len(expected) > 0
