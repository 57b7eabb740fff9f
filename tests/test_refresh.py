"""The whole monthly run, the column profile and the demand forecast over the small tables."""

from __future__ import annotations

import calendar
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.models import classifier
from farebox.operators.features import ml_ready_features
from farebox.plans import landing, modeling, refresh
from farebox.plans.tables import curated_trips, ingest_requests, raw_trips, read_table, taxi_zones
from farebox.sources.raw_zone import MonthNotAvailable


def test_a_refresh_fills_every_table_and_repeats_itself(spark, sf001, tmp_path):
    runs = [{r.result: r.row_count for r in refresh.refresh_lake(spark, sf001, str(tmp_path / "lake")).collect()} for _ in range(2)]
    found = runs[0]
    assert runs[1] == found and len(found) == 20
    # Every month of the year is asked for.
    ready = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001)).count()
    assert (found["trips_raw"], found["trips_curated"]) == (raw_trips(spark, sf001).count(), curated_trips(spark, sf001).count())
    assert {found[k] for k in found if k.endswith(("_view", "ml_ready"))} == {ready}
    assert found["rush_hour"] == 24 and found["trip_volume_by_month"] == 12


def test_models_are_fitted_on_one_reading_of_the_features(spark, sf001, tmp_path):
    fitted_on = []

    def fit_zones(rows):
        fitted_on.append((rows, rows.is_cached))
        return modeling.zone_classifier_or_frequencies(rows)

    rows = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001))
    modeling.fit_and_publish(rows, lambda name: str(tmp_path / name), fit_zones)
    ((training, was_kept),) = fitted_on
    assert was_kept and not training.is_cached


def test_views_are_counted_in_one_scan_of_their_table(spark, sf001, tmp_path):
    ready = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001))
    ready.write.parquet(str(tmp_path / "ready"))
    stored = spark.read.parquet(str(tmp_path / "ready"))
    views = {"ready": stored, "doubled": stored.withColumn("twice", F.col("total_amount") * 2), "none": stored.where("total_amount < 0")}
    counts = refresh.row_counts(views)
    n = ready.count()
    assert [tuple(r) for r in counts.collect()] == [("ready", n), ("doubled", n), ("none", 0)]
    assert "ReusedExchange" in counts._jdf.queryExecution().executedPlan().toString()


def test_zones_that_nothing_tells_are_predicted_by_frequency(spark, sf001, monkeypatch):
    def weak(model, rows):
        return 0.4, 0.5

    monkeypatch.setattr(classifier, "training_accuracy", weak)
    rows = ml_ready_features(curated_trips(spark, sf001), taxi_zones(spark, sf001))
    with pytest.raises(classifier.WeakClassifier):
        classifier.fit_zone_classifier(rows)
    found = classifier.predict_zone(modeling.zone_classifier_or_frequencies(rows), rows)
    assert found.select(classifier.PREDICTED).distinct().count() == 1


def test_a_refresh_without_months_keeps_what_there_is(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "ingest_requests", lambda *a: ingest_requests(*a).limit(0))
    with pytest.raises(MonthNotAvailable):
        refresh.refresh_lake(spark, sf001, str(tmp_path / "lake"))
    assert not (tmp_path / "lake" / "trips_curated").exists()


def test_profile_follows_each_file_and_its_layout(spark, sf001):
    found = {(r.source_file, r.column_name): r for r in landing.profile_raw_columns(spark, sf001).collect()}
    for table, year, columns in (("trip_records", 2025, 20), ("trip_records_prior", 2024, 19)):
        rows = read_table(spark, sf001, table).toPandas()
        for name, own in rows.groupby("source_file"):
            assert sum(key[0] == name for key in found) == columns
            for column in own.columns.drop("source_file"):
                r, values = found[name, column], own[column].dropna()
                assert (r.row_count, r.null_count) == (len(own), len(own) - len(values))
                assert abs(r.distinct_count - values.nunique()) <= max(1, 0.05 * values.nunique())
                if r.data_type in ("int", "bigint", "double") and len(values):
                    assert (r.min_value, r.max_value) == (values.min(), values.max())
                else:
                    assert r.min_value is None and r.max_value is None
        assert str(year) in name
    january, february = (f"yellow_tripdata_2025-0{m}.parquet" for m in (1, 2))
    assert [found[january, c].previous_type for c in ("VendorID", "Airport_fee", "cbd_congestion_fee")] == ["int", "double", None]
    assert found[february, "VendorID"].previous_type == "bigint"
    assert found["yellow_tripdata_2024-01.parquet", "VendorID"].previous_type is None


def test_forecast_is_about_as_good_as_the_mean_of_all_days(spark, sf01):
    found = modeling.forecast_zone_demand(spark, sf01).collect()
    trips = curated_trips(spark, sf01).where("PULocationID IS NOT NULL").select("PULocationID", "tpep_pickup_datetime").collect()
    past, then = Counter(), Counter()
    for zone, at in trips:
        if at.month < 12:
            past[zone, at.hour] += 1
        else:
            then[zone, at.date(), at.hour] += 1
    zones = {zone for zone, _ in past}
    assert len(found) == len(zones) * 31 * 24 == len({(r.PULocationID, r.pickup_date, r.hour) for r in found})
    days = 365 - calendar.monthrange(2025, 12)[1]
    errors = [0.0, 0.0]
    for r in found:
        assert r.pickups == then[r.PULocationID, r.pickup_date, r.hour] and r.predicted_pickups >= 0
        errors[0] += (r.predicted_pickups - r.pickups) ** 2
        errors[1] += (past[r.PULocationID, r.hour] / days - r.pickups) ** 2
    assert errors[0] <= 1.05**2 * errors[1]
    with pytest.raises(ValueError, match="earlier trips"):
        modeling.forecast_zone_demand(spark, sf01, month=1)
