"""The whole monthly run of the lake in one job."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR
from farebox.models import scoring
from farebox.operators import features
from farebox.operators.curate import curate_trips
from farebox.plans.landing import land_requested_months
from farebox.plans.modeling import fit_and_publish, zone_classifier_or_frequencies
from farebox.plans.reports import refresh_reports
from farebox.plans.tables import fresh_dir, taxi_zones
from farebox.sources.lake import read_curated, read_ml_ready, write_curated, write_ml_ready, write_tasks
from farebox.sources.raw_zone import MonthNotAvailable, read_raw_zone


def row_counts(results: dict[str, DataFrame]) -> DataFrame:
    """The name and number of rows of each result, counted in one query.

    Results that only add columns to the same stored table, as the prediction
    views do, are then counted in one scan of it.
    """
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("result"), "row_count") for name, rows in results.items()]
    return reduce(DataFrame.union, counts)


def refresh_lake(spark: SparkSession, data_dir: str, lake: str | None = None, year: int = DEFAULT_YEAR) -> DataFrame:
    """Land the requested months, then rebuild from those of ``year`` all that the lake holds.

    Under ``lake`` (a new folder by default) come the raw zone, the curated and
    feature tables, the three models and the dashboard reports; the prediction
    views are published. Where the features tell too little about the pickup
    zone for a classifier, its view has the zones' frequencies. Returns each result's name and number of rows. If no
    month of ``year`` could be landed, the run fails before it replaces anything else.
    """
    lake = lake or fresh_dir(spark, "lake")
    landed = land_requested_months(spark, data_dir, f"{lake}/raw").where(f"status = 'landed' AND year = {int(year)}")
    if landed.isEmpty():
        raise MonthNotAvailable(f"no requested month of {year} has a source file")
    raw = read_raw_zone(spark, f"{lake}/raw", year)
    write_curated(curate_trips(raw, year), f"{lake}/trips_curated", write_tasks(spark, f"{lake}/raw"))
    curated = read_curated(spark, f"{lake}/trips_curated")
    # The reports need no features or models, so they are refreshed meanwhile.
    with ThreadPoolExecutor(max_workers=1) as pool:
        refreshed = pool.submit(refresh_reports, spark, f"{lake}/trips_curated", f"{lake}/reports")
        write_ml_ready(features.ml_ready_features(curated, taxi_zones(spark, data_dir)), f"{lake}/trips_ml_ready")
        ready = read_ml_ready(spark, f"{lake}/trips_ml_ready")
        fit_and_publish(ready, lambda name: f"{lake}/models/{name}", zone_classifier_or_frequencies)
        reports = refreshed.result()
    views = (scoring.FARE_VIEW, scoring.DURATION_VIEW, scoring.ZONE_VIEW)
    results = {"trips_raw": raw, "trips_curated": curated, "trips_ml_ready": ready, **{v: spark.table(v) for v in views}}
    counts = spark.createDataFrame(row_counts(results).collect(), "result string, row_count bigint")
    return counts.union(reports.select("report", F.col("rows")))
