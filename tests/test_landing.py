"""Raw zone: landing, reruns, missing months, layout drift, scans and the monthly refresh."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from farebox.plans import landing
from farebox.plans.tables import trip_feed, trip_records
from farebox.schema import TRIP_COLUMNS
from farebox.sources import raw_zone
from farebox.sources.lake import read_curated


def scratch() -> str:
    return tempfile.mkdtemp(prefix="farebox-test-")


def test_month_names_and_validation():
    assert raw_zone.month_file_name(2025, 3) == "yellow_tripdata_2025-03.parquet"
    for bad in ((2025, 13), (2025, 0), (25, 1)):
        with pytest.raises(ValueError):
            raw_zone.month_file_name(*bad)


def test_landing_twice_keeps_one_copy(spark, sf001):
    raw = scratch()
    feed = trip_feed(spark, sf001)
    first = raw_zone.land_month(spark, feed, raw, 2025, 2).count()
    again = raw_zone.land_month(spark, feed, raw, 2025, 2).count()
    expected = trip_records(spark, sf001).where(F.col("source_file") == "yellow_tripdata_2025-02.parquet").count()
    assert first == again == expected
    assert raw_zone.read_raw_zone(spark, raw, 2025).count() == expected


def test_missing_month_writes_nothing(spark, sf001):
    raw = scratch()
    feed = trip_feed(spark, sf001)
    raw_zone.land_month(spark, feed, raw, 2025, 1)
    with pytest.raises(raw_zone.MonthNotAvailable):
        raw_zone.land_month(spark, feed, raw, 2031, 2)
    with pytest.raises(ValueError):
        raw_zone.land_month(spark, feed, raw, 2025, 13)
    assert raw_zone.landed_months(spark, raw, 2025) == {1}
    assert raw_zone.landed_months(spark, raw, 2031) == set()


def test_older_layout_is_conformed_on_landing(spark, sf001):
    raw = scratch()
    landed = raw_zone.land_month(spark, trip_feed(spark, sf001), raw, 2024, 5)
    assert landed.columns == list(TRIP_COLUMNS)
    assert dict(landed.dtypes)["VendorID"] == "bigint" and dict(landed.dtypes)["RatecodeID"] == "bigint"
    assert landed.where(F.col("cbd_congestion_fee").isNotNull()).count() == 0
    prior = spark.read.parquet(f"{sf001}/trip_records_prior.parquet").where(
        F.col("source_file") == "yellow_tripdata_2024-05.parquet"
    )
    assert landed.where(F.col("Airport_fee").isNotNull()).count() == prior.where(F.col("airport_fee").isNotNull()).count()


def test_raw_zone_scan_takes_month_from_file_name(spark, sf001):
    raw = scratch()
    feed = trip_feed(spark, sf001)
    for m in (1, 3):
        raw_zone.land_month(spark, feed, raw, 2025, m)
    raw_zone.land_month(spark, feed, raw, 2024, 3)
    scanned = raw_zone.read_raw_zone(spark, raw, 2025)
    months = {r["month"] for r in scanned.select("month").distinct().collect()}
    assert months == {1, 3}
    late = scanned.where((F.col("month") == 3) & (F.month("tpep_pickup_datetime") != 3)).count()
    expected_late = (
        trip_records(spark, sf001)
        .where((F.col("source_file") == "yellow_tripdata_2025-03.parquet") & (F.month("tpep_pickup_datetime") != 3))
        .count()
    )
    assert late == expected_late


def test_scan_raw_all_years_keeps_existing_view(spark, sf001):
    spark.catalog.dropTempView("trips_raw_all")
    first = landing.scan_raw_all_years(spark, sf001)
    assert spark.catalog.tableExists("trips_raw_all")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("trips_raw_all")
    second = landing.scan_raw_all_years(spark, sf001)
    assert spark.table("trips_raw_all").columns == ["x"]
    assert second.count() == first.count()
    spark.catalog.dropTempView("trips_raw_all")


def test_monthly_refresh_with_months_landed_before(spark, sf001):
    base = scratch()
    raw, curated_path = f"{base}/raw", f"{base}/curated"
    feed = trip_records(spark, sf001)
    for m in (1, 2, 2, 4):
        raw_zone.land_month(spark, feed, raw, 2025, m)
    out = landing.refresh_month(spark, feed, raw, curated_path, 2025, 6)
    assert raw_zone.landed_months(spark, raw, 2025) == {1, 2, 3, 4, 5, 6}
    from farebox.operators.curate import curate_trips
    from farebox.plans.tables import raw_trips

    expected = curate_trips(raw_trips(spark, sf001).where(F.col("month") <= 6))
    assert out.drop("pickup_date").exceptAll(expected).count() == 0
    assert expected.exceptAll(out.drop("pickup_date")).count() == 0
    with pytest.raises(raw_zone.MonthNotAvailable):
        landing.refresh_month(spark, feed, raw, curated_path, 2031, 2)
    assert read_curated(spark, curated_path).count() == out.count()


def test_a_refresh_finds_the_months_to_fill_in_without_reading_trips_again(spark, sf001, tmp_path, monkeypatch):
    raw, looked_in = str(tmp_path / "raw"), []
    months_in_feed = raw_zone.months_in_feed

    def noted(files, year):
        looked_in.append(files.count())
        return months_in_feed(files, year)

    monkeypatch.setattr(raw_zone, "months_in_feed", noted)
    feed = trip_records(spark, sf001).where("source_file NOT LIKE '%-02.parquet'")
    for month, landed in ((4, {1, 3, 4}), (5, {1, 3, 4, 5})):
        found = landing.refresh_month(spark, feed, raw, str(tmp_path / "curated"), 2025, month)
        assert raw_zone.landed_months(spark, raw, 2025) == landed
        assert found.count() == landing.curate(raw_zone.read_raw_zone(spark, raw)).count()
    # The names of a few stored files, not those of all trips.
    assert len(looked_in) == 2 and all(0 < n < 100 for n in looked_in)
    with pytest.raises(raw_zone.MonthNotAvailable):
        landing.refresh_month(spark, feed, str(tmp_path / "other"), str(tmp_path / "curated"), 2025, 2)
    assert not (tmp_path / "other").exists() and len(looked_in) == 2


def test_land_requested_months_reports_each_month_once(spark, sf001):
    raw = scratch()
    report = landing.land_requested_months(spark, sf001, raw=raw)
    rows = report.collect()
    keys = [(r["year"], r["month"]) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {(r["year"], r["month"]): r for r in rows}
    assert by_key[(2031, 2)]["status"] == "missing" and by_key[(2031, 2)]["row_count"] == 0
    landed = [r for r in rows if r["status"] == "landed"]
    assert landed and all(r["row_count"] > 0 for r in landed)
    assert raw_zone.read_raw_zone(spark, raw, None).count() == sum(r["row_count"] for r in landed)
    again = landing.land_requested_months(spark, sf001, raw=raw).collect()
    assert sorted(again) == sorted(rows)
    assert raw_zone.read_raw_zone(spark, raw, None).count() == sum(r["row_count"] for r in landed)


def test_curated_table_rebuild_replaces_it(spark, sf001):
    from farebox.plans.curation import build_curated_trips

    path = scratch() + "/curated"
    first = build_curated_trips(spark, sf001, path=path).count()
    second = build_curated_trips(spark, sf001, path=path).count()
    assert first == second == read_curated(spark, path).count()


def test_date_range_is_inclusive(spark, sf001):
    from farebox.plans.curation import curated_trips_for_dates

    rows = curated_trips_for_dates(spark, sf001, "2025-03-01", "2025-03-07")
    dates = {r[0] for r in rows.select("pickup_date").distinct().collect()}
    assert min(d.isoformat() for d in dates) == "2025-03-01"
    assert max(d.isoformat() for d in dates) == "2025-03-07"


def test_odd_file_names_give_null_year_and_month(spark):
    names = ["yellow_tripdata_2025-03.parquet", "yellow_tripdata_2025-3.parquet", "notes.txt"]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = [(r["year"], r["month"]) for r in raw_zone.with_file_year_month(df).collect()]
    assert got == [(2025, 3), (None, None), (None, None)]
