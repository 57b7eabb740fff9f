"""Report semantics on hand-built rows, and report invariants on the test tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farebox.operators import reports
from farebox.plans.tables import curated_trips
from tests.rows import BASE_PICKUP, trip, trips_df


def test_fare_per_mile_is_a_mean_of_ratios(spark):
    rows = [trip(fare_amount=10.0, trip_distance=1.0), trip(fare_amount=10.0, trip_distance=10.0)]
    df = trips_df(spark, rows)
    assert reports.fare_per_mile_by_hour(df).first()["abg_fare_per_mile"] == pytest.approx(5.5)
    assert reports.fare_per_mile_by_day(df).first()["avg_fare_per_mile"] == 5.5


def test_zero_distance_group_gives_null_not_error(spark):
    df = trips_df(spark, [trip(trip_distance=0.0), trip(trip_distance=None)])
    assert reports.fare_per_mile_by_hour(df).first()["abg_fare_per_mile"] is None


def test_payment_tips_are_summed_and_null_is_a_group(spark):
    rows = [trip(tip_amount=1.0), trip(tip_amount=3.0), trip(payment_type=None, total_amount=5.0)]
    out = {r["payment_type"]: r for r in reports.revenue_by_payment_type(trips_df(spark, rows)).collect()}
    assert out[1]["ag_tip"] == 4.0 and out[1]["num_trips"] == 2 and out[1]["total_revenue"] == 38.0
    assert out[None]["num_trips"] == 1


def test_money_sums_are_exact_cents(spark):
    rows = [trip(total_amount=0.1) for _ in range(10)] + [trip(total_amount=0.2)]
    out = reports.rush_hour(trips_df(spark, rows)).first()
    assert out["total_revenue"] == 1.2


def test_rounded_means_round_half_away_from_zero(spark):
    up = trips_df(spark, [trip(trip_distance=0.01), trip(trip_distance=0.02)])
    assert reports.rush_hour(up).first()["avg_distance"] == 0.02
    neg = trips_df(spark, [trip(total_amount=-0.01), trip(total_amount=-0.02), trip(VendorID=2, total_amount=-0.02)])
    vendor = reports.vendor_performance(neg).first()
    assert vendor["avg_earning_per_trip"] == -0.02 and vendor["total_earning"] == -0.05


def test_tip_distribution_keeps_highest_percentages(spark):
    rows = [trip(fare_amount=100.0, tip_amount=float(i)) for i in range(1, 22)] + [
        trip(fare_amount=100.0, tip_amount=1.0) for _ in range(5)
    ] + [trip(tip_amount=0.0)]
    out = reports.tip_percent_distribution(trips_df(spark, rows)).collect()
    assert [r["tip_percent"] for r in out] == [float(i) for i in range(21, 1, -1)]


def test_tip_percent_null_when_fare_zero_ranks_last(spark):
    rows = [trip(fare_amount=0.0, tip_amount=1.0), trip(fare_amount=10.0, tip_amount=1.0)]
    out = reports.tip_percent_distribution(trips_df(spark, rows)).collect()
    assert [r["tip_percent"] for r in out] == [10.0, None]


def test_duration_distribution_only_forward_trips(spark):
    rows = [trip(tpep_dropoff_datetime=BASE_PICKUP + dt.timedelta(seconds=s)) for s in (-60, 0, 30)]
    out = reports.duration_distribution(trips_df(spark, rows)).collect()
    assert [(r["trip_duration_min"], r["trip_count"]) for r in out] == [(0, 1)]


def test_top_pairs_ties_break_on_ids(spark):
    rows = [trip(PULocationID=pu, DOLocationID=1) for pu in range(11, 0, -1)]
    out = reports.top_location_pairs(trips_df(spark, rows)).collect()
    assert [r["PULocationID"] for r in out] == list(range(1, 11))


def test_revenue_matrix_needs_more_than_threshold(spark):
    rows = [trip(PULocationID=1, DOLocationID=1)] * 50 + [trip(PULocationID=2, DOLocationID=2)] * 51
    out = reports.location_revenue_matrix(trips_df(spark, rows)).collect()
    assert [(r["PULocationID"], r["trip_count"]) for r in out] == [(2, 51)]


def test_revenue_matrix_cuts_lowest_revenue(spark):
    rows = []
    for pair in range(101):
        rows += [trip(PULocationID=pair, DOLocationID=0, total_amount=10.0 + pair)] * 51
    out = reports.location_revenue_matrix(trips_df(spark, rows)).collect()
    assert len(out) == 100 and min(r["PULocationID"] for r in out) == 1


def test_month_volume_from_pickup_time(spark):
    rows = [trip(tpep_pickup_datetime=dt.datetime(2025, 1, 31, 23, 0), tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 1))]
    out = reports.trip_volume_by_month(trips_df(spark, rows)).first()
    assert out["trip_month"] == dt.date(2025, 1, 1)


def test_location_stats_counts_each_end(spark):
    rows = [trip(PULocationID=1, DOLocationID=1), trip(PULocationID=1, DOLocationID=None)]
    out = {(r["role"], r["LocationID"]): r["trip_count"] for r in reports.location_stats(trips_df(spark, rows)).collect()}
    assert out == {("pickup", 1): 2, ("dropoff", 1): 1, ("dropoff", None): 1}


def test_empty_input_gives_no_rows_same_schema(spark):
    empty = trips_df(spark, [])
    for name, frame in reports.all_reports(empty).items():
        assert frame.count() == 0, name
        assert frame.schema.simpleString() == getattr(reports, name)(trips_df(spark, [trip()])).schema.simpleString(), name


def same(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b, strict=True):
        for u, v in zip(x, y, strict=True):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_one_pass_dashboard_equals_single_reports(spark, folder, request):
    curated = curated_trips(spark, request.getfixturevalue(folder))
    together = reports.all_reports(curated)
    assert set(together) == {
        "fare_per_mile_by_hour", "fare_per_mile_by_day", "distance_by_hour", "rush_hour",
        "revenue_by_payment_type", "vendor_performance", "tip_percent_distribution",
        "duration_distribution", "top_location_pairs", "location_revenue_matrix",
        "trip_volume_by_day", "trip_volume_by_month", "fare_components", "location_stats",
    }
    for name, frame in together.items():
        alone = getattr(reports, name)(curated)
        assert alone.schema.simpleString() == frame.schema.simpleString(), name
        assert same(alone.collect(), frame.collect()), name


def test_counts_add_up_to_curated_rows(spark, odd):
    curated = curated_trips(spark, odd)
    n = curated.count()
    assert reports.rush_hour(curated).agg(F.sum("trips")).first()[0] == n
    assert reports.revenue_by_payment_type(curated).agg(F.sum("num_trips")).first()[0] == n
    assert reports.vendor_performance(curated).agg(F.sum("total_trips")).first()[0] == n
    assert reports.trip_volume_by_day(curated).agg(F.sum("total_trips")).first()[0] == n
    assert reports.trip_volume_by_month(curated).agg(F.sum("total_trips")).first()[0] == n
    stats = reports.location_stats(curated).groupBy("role").agg(F.sum("trip_count").alias("n")).collect()
    assert {r["role"]: r["n"] for r in stats} == {"pickup": n, "dropoff": n}


def test_results_do_not_depend_on_partitioning(spark, sf001):
    curated = curated_trips(spark, sf001)
    shuffled = curated.repartition(7, F.rand(seed=3))
    for name in ("rush_hour", "fare_components", "vendor_performance", "location_stats"):
        a = getattr(reports, name)(curated).collect()
        b = getattr(reports, name)(shuffled).collect()
        assert a == b, name


def test_report_refresh_over_a_date_window(spark, sf001):
    import tempfile

    from farebox.plans.reports import refresh_reports
    from farebox.sources.lake import write_curated

    base = tempfile.mkdtemp(prefix="farebox-window-")
    curated = curated_trips(spark, sf001)
    write_curated(curated, f"{base}/curated")
    summary = refresh_reports(spark, f"{base}/curated", f"{base}/reports", start_date="2025-03-01", end_date="2025-03-31")
    paths = {r["report"]: r["path"] for r in summary.collect()}
    march = curated.where(F.to_date("tpep_pickup_datetime").between("2025-03-01", "2025-03-31"))
    for name in ("rush_hour", "trip_volume_by_day", "vendor_performance", "location_stats"):
        expected = getattr(reports, name)(march)
        got = spark.read.parquet(paths[name])
        assert got.count() == expected.count(), name
        assert got.exceptAll(expected).count() == 0, name
