"""Monthly monitoring: model errors, retraining, reports over dates and the raw zone's inventory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farebox.functions.rules import passes_curation
from farebox.operators.curate import curate_trips
from farebox.plans import curation, modeling, monitoring, reports
from farebox.plans.tables import trip_feed, trip_records
from farebox.plans.zones import ml_ready_features
from farebox.sources import lake
from farebox.sources.raw_zone import month_file_name


def test_monthly_errors_add_up_to_the_whole(spark, sf01):
    months = monitoring.model_drift_by_month(spark, sf01).collect()
    whole = {r["metric"]: r["value"] for r in modeling.evaluate_fare_model(spark, sf01).collect()}
    n = sum(m["feature_rows"] for m in months)
    assert n == ml_ready_features(spark, sf01).count() and len(months) == 12
    assert sum(m["mae"] * m["feature_rows"] for m in months) / n == pytest.approx(whole["mae"])
    assert sum(m["rmse"] ** 2 * m["feature_rows"] for m in months) / n == pytest.approx(whole["rmse"] ** 2)


def test_retraining_keeps_the_better_model(spark, sf01):
    found = {r["model"]: r for r in monitoring.retrain_fare_model(spark, sf01).collect()}
    new, old = found["candidate"], found["deployed"]
    assert new["training_rows"] > old["training_rows"] and new["holdout_rows"] == old["holdout_rows"] > 0
    assert new["kept"] == (new["rmse"] < old["rmse"]) and new["kept"] != old["kept"]


def test_a_report_over_the_whole_year_is_the_report(spark, sf001):
    for name in monitoring.DASHBOARD_REPORTS:
        year = monitoring.report_for_dates(spark, sf001, name, "2025-01-01", "2025-12-31").collect()
        whole = getattr(reports, name)(spark, sf001).collect()
        assert len(year) == len(whole), name
        for a, b in zip(sorted(year, key=repr), sorted(whole, key=repr), strict=True):
            assert tuple(a) == pytest.approx(tuple(b)), name
    with pytest.raises(ValueError, match="no report"):
        monitoring.report_for_dates(spark, sf001, "unheard_of")


def test_inventory_counts_the_rows_of_the_feed(spark, sf001):
    found = {r["file_name"]: r for r in monitoring.landed_month_inventory(spark, sf001).collect()}
    expected = trip_feed(spark, sf001).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()
    assert {name: r["row_count"] for name, r in found.items()} == {r["source_file"]: r["n"] for r in expected}
    assert all(r["file_count"] >= 1 and r["total_bytes"] > 0 for r in found.values())


def test_each_month_carries_on_with_the_model_that_the_last_one_deployed(spark, sf01, tmp_path):
    deployments = str(tmp_path / "deployments")
    first = {r["model"]: r for r in monitoring.retrain_fare_model(spark, sf01, 5, deployments=deployments).collect()}
    kept = next(r for r in first.values() if r["kept"])
    then = {r["model"]: r for r in monitoring.retrain_fare_model(spark, sf01, 6, deployments=deployments).collect()}
    assert then["deployed"]["training_rows"] == kept["training_rows"]
    assert spark.read.parquet(deployments).count() == 3
    for month in (1, 2):
        with pytest.raises(ValueError, match="earlier trips"):
            monitoring.retrain_fare_model(spark, sf01, month)


def test_publishing_replaces_the_whole_table(spark, sf001, tmp_path):
    table = str(tmp_path / "published")
    with pytest.raises(ValueError, match="nothing has been published"):
        monitoring.read_published(spark, table)
    for share in (1.0, 0.1, 0.0):
        files = monitoring.publish_checked_months(spark, sf001, share, table=table).collect()
        published = [r["source_file"] for r in files if r["status"] == "published"]
        expected = curate_trips(trip_records(spark, sf001).where(F.col("source_file").isin(published)))
        found = monitoring.read_published(spark, table).drop("pickup_date")
        assert found.count() == expected.count() == sum(r["published_rows"] for r in files)
        assert found.exceptAll(expected).count() == 0


def test_a_correction_cut_off_while_dates_are_replaced_loses_no_trips(spark, sf001, tmp_path, monkeypatch):
    path, feed = str(tmp_path / "trips"), trip_records(spark, sf001)
    name = month_file_name(2025, 3)
    late = F.when(F.col("source_file") == name, F.col("tpep_pickup_datetime") - F.expr("INTERVAL 40 DAYS"))
    faulty = feed.withColumn("tpep_pickup_datetime", F.coalesce(late, "tpep_pickup_datetime"))
    curation.build_deliveries(faulty, path)

    def cut_off(rows, table, *_, **__):
        # The dates' old folders are gone, and the new ones not yet there.
        for r in rows.select("pickup_date").distinct().collect():
            rows.drop("pickup_date").limit(0).write.mode("overwrite").parquet(f"{table}/pickup_date={r[0]}")
        raise OSError("cut off")

    with monkeypatch.context() as patched:
        patched.setattr(lake, "write_curated", cut_off)
        with pytest.raises(OSError, match="cut off"):
            curation.replace_corrected_month(spark, feed, path, 3)
    for _ in range(2):
        found = curation.replace_corrected_month(spark, feed, path, 3).drop("pickup_date")
        expected = feed.where(passes_curation()).select(*found.columns)
        assert found.count() == expected.count() and found.exceptAll(expected).count() == 0
