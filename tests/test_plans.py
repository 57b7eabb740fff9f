"""Physical plans: filters reach the scan, dates prune folders, zones broadcast, top-k stays partial."""

from __future__ import annotations

import contextlib
import io
import tempfile

from farebox.operators import reports
from farebox.plans import curation, zones
from farebox.plans.tables import curated_trips
from farebox.sources.lake import read_curated_dates, write_curated, write_tasks


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_curation_rules_are_pushed_to_parquet(spark, sf001):
    text = plan(curated_trips(spark, sf001))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    for fragment in (
        "GreaterThan(trip_distance,0.0)",
        "GreaterThanOrEqual(passenger_count,1.0)",
        "LessThanOrEqual(passenger_count,6.0)",
        "GreaterThan(fare_amount,0.0)",
        "LessThan(total_amount,500.0)",
        "GreaterThanOrEqual(tpep_pickup_datetime,2025-01-01T00:00)",
        "LessThan(tpep_dropoff_datetime,2026-01-01T00:00)",
        "StringStartsWith(source_file,yellow_tripdata_2025-)",
    ):
        assert fragment in pushed, fragment


def test_reports_read_only_needed_columns(spark, sf001):
    text = plan(reports.trip_volume_by_day(curated_trips(spark, sf001)))
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "VendorID" not in schema and "tip_amount" not in schema and "store_and_fwd_flag" not in schema


def test_date_range_prunes_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="farebox-plan-") + "/curated"
    write_curated(curated_trips(spark, sf001), path)
    df = read_curated_dates(spark, path, "2025-03-01", "2025-03-07")
    text = plan(df)
    line = next(x for x in text.splitlines() if x.startswith("PartitionFilters"))
    assert ">= 2025-03-01" in line and "<= 2025-03-07" in line
    read = {r[0].split("pickup_date=")[1].split("/")[0] for r in df.select("_metadata.file_path").distinct().collect()}
    assert read and all("2025-03-01" <= d <= "2025-03-07" for d in read)


def test_zone_joins_are_broadcast(spark, sf001):
    text = plan(zones.enrich_zones(spark, sf001))
    details = [x for x in text.splitlines() if x.startswith("(") and "BroadcastHashJoin" in x]
    assert len(details) == 2
    assert "SortMergeJoin" not in text


def test_top_k_does_not_sort_everything(spark, sf001):
    text = plan(reports.top_location_pairs(curated_trips(spark, sf001)))
    assert "TakeOrderedAndProject" in text


def test_aggregations_are_partial_then_final(spark, sf001):
    text = plan(reports.location_revenue_matrix(curated_trips(spark, sf001)))
    assert text.count("HashAggregate") >= 2


def test_amounts_are_converted_once_for_each_trip_in_the_dashboard_totals(spark, sf001):
    text = plan(reports.dashboard_totals(curated_trips(spark, sf001)))
    functions = [line for line in text.splitlines() if line.startswith("Functions")]
    assert functions and "round(" in text and not any("round(" in line for line in functions)


def test_write_tasks_grow_before_a_task_gets_too_much_to_sort(spark, tmp_path):
    with (tmp_path / "month.parquet").open("wb") as f:
        f.truncate(320 * 1024 * 1024)  # only its length counts
    assert write_tasks(spark, str(tmp_path)) == 10


def test_judged_trips_are_stored_without_a_sort(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(curation, "fresh_dir", lambda *_: str(tmp_path / "run"))
    curation.quarantine_rejected_trips(spark, sf001)
    assert list((tmp_path / "run/judged").glob("*.parquet")) and not list((tmp_path / "run/judged").glob("*=*"))


def test_hot_location_pair_is_split_across_write_tasks(spark):
    import datetime as dt

    from tests.rows import trip, trips_df

    start = dt.datetime(2025, 6, 1, 0, 0)
    rows = [
        trip(
            PULocationID=142,
            DOLocationID=7,
            tpep_pickup_datetime=start + dt.timedelta(seconds=20 * i),
            tpep_dropoff_datetime=start + dt.timedelta(seconds=20 * i + 600),
        )
        for i in range(3000)
    ] + [trip(PULocationID=3, DOLocationID=4)]
    path = tempfile.mkdtemp(prefix="farebox-plan-") + "/curated"
    write_curated(trips_df(spark, rows), path, partitions=4)
    stored = spark.read.parquet(path).where("pickup_date = '2025-06-01'").select(
        "_metadata.file_path", "PULocationID", "DOLocationID", "tpep_pickup_datetime"
    )
    files = stored.groupBy("file_path").count().collect()
    assert len(files) >= 3 and max(r["count"] for r in files) < 3000
    for f in files:
        times = [r[0] for r in stored.where(stored.file_path == f["file_path"]).select("tpep_pickup_datetime").collect()]
        assert times == sorted(times)


def test_quarantine_write_keeps_files_few(spark):
    import glob

    from pyspark.sql import functions as F

    from farebox.operators.curate import rejected_trips
    from farebox.sources.lake import write_quarantine
    from tests.rows import trip, trips_df

    rows = [trip(trip_distance=0.0)] * 40 + [trip(fare_amount=0.0)] * 40 + [trip(total_amount=900.0)] * 40
    raw = trips_df(spark, rows, source_file="yellow_tripdata_2025-03.parquet").repartition(16)
    path = tempfile.mkdtemp(prefix="farebox-plan-") + "/quarantine"
    write_quarantine(rejected_trips(raw), path, partitions=4)
    files = glob.glob(f"{path}/reject_reason=*/*.parquet")
    assert len(files) <= 4 + 3
    back = spark.read.parquet(path)
    assert back.count() == 120
    assert {r[0] for r in back.select("reject_reason").distinct().collect()} == {"distance", "fare", "total"}
    assert back.where(F.col("source_file").isNull()).count() == 0


def test_a_busy_date_of_a_stream_is_written_by_several_tasks(spark):
    import datetime as dt
    import glob

    from farebox.streaming.ingest import ingest_new_months
    from tests.rows import trip, trips_df

    base = tempfile.mkdtemp(prefix="farebox-plan-")
    start = dt.datetime(2025, 6, 1)
    rows = [
        trip(
            PULocationID=i * 7919 % 100_003,
            tpep_pickup_datetime=start + dt.timedelta(days=0 if i % 10 else i % 20 + 1, seconds=i),
            tpep_dropoff_datetime=start + dt.timedelta(days=25, seconds=i),
        )
        for i in range(20_000)
    ]
    trips_df(spark, rows).repartition(16).write.parquet(f"{base}/raw/yellow_tripdata_2025-06.parquet")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "100KB")
    try:
        stored = ingest_new_months(spark, f"{base}/raw", f"{base}/out", f"{base}/checkpoint")
    finally:
        spark.conf.unset(size)
    assert stored.count() == 20_000
    busy, quiet = (len(glob.glob(f"{base}/out/pickup_date=2025-06-{day}/*.parquet")) for day in ("01", "12"))
    assert busy >= 4 and quiet == 1


def test_empty_quarantine_reads_as_no_rows(spark):
    from farebox.operators.curate import rejected_trips
    from farebox.sources.lake import read_quarantine, write_quarantine
    from tests.rows import trip, trips_df

    raw = trips_df(spark, [trip(), trip()], source_file="yellow_tripdata_2025-03.parquet")
    path = tempfile.mkdtemp(prefix="farebox-plan-") + "/quarantine"
    write_quarantine(rejected_trips(raw), path)
    back = read_quarantine(spark, path)
    assert back.count() == 0 and back.columns[-2:] == ["source_file", "reject_reason"]
