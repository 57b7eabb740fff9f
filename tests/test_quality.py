"""Data-quality checks on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions.rules import passes_curation
from farebox.operators.quality import (
    curation_rejects_by_rule,
    raw_file_audit,
    unmatched_zone_locations,
    zone_lookup_duplicates,
)
from farebox.plans.tables import trip_records
from farebox.sources.layout import conform_trips
from tests.rows import trip, trips_df, zones_df

MARCH = "yellow_tripdata_2025-03.parquet"
APRIL = "yellow_tripdata_2025-04.parquet"


def test_audit_counts_repeats_with_nulls_equal(spark):
    late = trip(tpep_pickup_datetime=dt.datetime(2025, 2, 27, 9), tpep_dropoff_datetime=dt.datetime(2025, 2, 27, 10))
    rows = [
        dict(trip(tip_amount=None), source_file=MARCH),
        dict(trip(tip_amount=None), source_file=MARCH),
        dict(trip(tip_amount=None), source_file=MARCH),
        dict(trip(), source_file=MARCH),
        dict(trip(tpep_pickup_datetime=None), source_file=MARCH),
        dict(late, source_file=MARCH),
        dict(trip(), source_file=APRIL),
    ]
    out = {r["source_file"]: r for r in raw_file_audit(trips_df(spark, rows, source_file=MARCH)).collect()}
    march = out[MARCH]
    assert (march["year"], march["month"]) == (2025, 3)
    assert march["row_count"] == 6 and march["repeated_rows"] == 2
    assert march["null_pickups"] == 1 and march["out_of_month_rows"] == 1
    assert march["min_pickup"] == dt.datetime(2025, 2, 27, 9) and march["max_pickup"] == dt.datetime(2025, 3, 10, 10)
    april = out[APRIL]
    assert april["row_count"] == 1 and april["out_of_month_rows"] == 1 and april["repeated_rows"] == 0


def test_audit_compares_rows_that_share_a_hash(spark):
    rows = [trip(), trip(), trip(tip_amount=3.0), trip(tip_amount=None)]
    out = raw_file_audit(trips_df(spark, rows, source_file=MARCH), row_hash=F.lit(7)).first()
    assert (out["row_count"], out["repeated_rows"]) == (4, 1)


def test_rejects_and_kept_rows_add_up_per_file(spark, odd):
    feed = conform_trips(trip_records(spark, odd))
    rejects = {
        r["source_file"]: (r["rejected"], r["total"])
        for r in curation_rejects_by_rule(feed)
        .groupBy("source_file")
        .agg(F.sum("rejected_rows").alias("rejected"), F.first("total_rows").alias("total"))
        .collect()
    }
    kept = {r["source_file"]: r["count"] for r in feed.where(passes_curation()).groupBy("source_file").count().collect()}
    sizes = {r["source_file"]: r["count"] for r in feed.groupBy("source_file").count().collect()}
    for name, size in sizes.items():
        rejected, total = rejects.get(name, (0, size))
        assert total == size
        assert rejected + kept.get(name, 0) == size


def test_unmatched_locations(spark):
    zones = zones_df(spark, [(1, "Harborview", "A", "Core Zone"), (2, None, "B", "N/A"), (3, "Unknown", "C", None)])
    rows = [trip(PULocationID=1, DOLocationID=2), trip(PULocationID=9, DOLocationID=3), trip(PULocationID=None, DOLocationID=2)]
    out = {(r["role"], r["LocationID"]): (r["issue"], r["trip_count"]) for r in unmatched_zone_locations(trips_df(spark, rows), zones).collect()}
    assert out == {
        ("pickup", 9): ("missing", 1),
        ("pickup", None): ("missing", 1),
        ("dropoff", 2): ("no_borough", 2),
    }


def test_zone_duplicates(spark):
    zones = zones_df(
        spark,
        [(5, "Stonebay", "E", "Ring Zone"), (5, "Stonebay", "E (old)", "Ring Zone"), (6, "A", "x", None),
         (6, "B", "y", None), (6, None, "z", None), (7, "A", "q", None)],
    )
    out = {r["LocationID"]: (r["zone_rows"], r["distinct_boroughs"]) for r in zone_lookup_duplicates(zones).collect()}
    assert out == {5: (2, 1), 6: (3, 2)}
