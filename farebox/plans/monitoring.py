"""Jobs that watch the stored lake from month to month, and decide what enters it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.money import dollars, sum_cents
from farebox.functions.rules import DEFAULT_YEAR, passes_curation, reject_reason
from farebox.functions.time import PICKUP, month_start_of
from farebox.models import evaluate, linear
from farebox.operators import approx, drift, features, reports
from farebox.operators.curate import curate_trips
from farebox.operators.ordering import small_sorted
from farebox.plans.curation import stored_curated, stored_quarantine
from farebox.plans.modeling import FARE_MODEL, stored_fare_model
from farebox.plans.tables import (
    CURATED_TRIPS_CTE_SQL,
    TRIP_COLUMN_LIST_SQL,
    TRIP_RECORDS,
    TRIP_RECORDS_PRIOR,
    curated_trips,
    fresh_dir,
    lake_dir,
    read_table,
    table_path,
    taxi_zones,
    trip_feed,
    trip_records,
)
from farebox.schema import TRIP_COLUMNS
from farebox.sources import raw_zone
from farebox.sources.lake import add_note, is_complete, read_curated_dates, read_notes, read_whole, replace_whole, write_tasks
from farebox.sources.layout import SOURCE_FILE, conform_trips

DASHBOARD_REPORTS = {
    report.__name__: report
    for report in (
        reports.fare_per_mile_by_hour,
        reports.fare_per_mile_by_day,
        reports.distance_by_hour,
        reports.rush_hour,
        reports.revenue_by_payment_type,
        reports.vendor_performance,
        reports.tip_percent_distribution,
        reports.duration_distribution,
        reports.top_location_pairs,
        reports.location_revenue_matrix,
        reports.trip_volume_by_day,
        reports.trip_volume_by_month,
        reports.fare_components,
        reports.location_stats,
    )
}
PREDICTED_FARE = f"predicted_{linear.FARE_LABEL}"


def report_for_dates(
    spark: SparkSession,
    data_dir: str,
    report: str = "revenue_by_payment_type",
    start_date: dt.date | str = "2025-03-01",
    end_date: dt.date | str = "2025-03-07",
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """One dashboard report over the stored curated trips picked up from ``start_date`` to ``end_date``."""
    if report not in DASHBOARD_REPORTS:
        raise ValueError(f"no report {report!r}; there are {', '.join(DASHBOARD_REPORTS)}")
    curated = stored_curated(spark, data_dir, year)
    return DASHBOARD_REPORTS[report](read_curated_dates(spark, curated, start_date, end_date))


def distinct_pairs_for_dates(
    spark: SparkSession, data_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips and distinct location pairs of each range of pickup dates, by default every month and the whole year.

    Distinct counts of days can't be added up, but their sketches can be merged. The lake keeps one for each date,
    which is written first if these trips have none yet; after that no trip is read, whatever the ranges.
    """
    path = f"{lake_dir(spark, data_dir)}/pair_sketches-{year}"
    if not is_complete(spark, path):
        approx.daily_pair_sketches(curated_trips(spark, data_dir, year)).write.mode("overwrite").parquet(path)
    if ranges is None:
        starts = [*(dt.date(year, month, 1) for month in range(1, 13)), dt.date(year + 1, 1, 1)]
        ranges = [(a, b - dt.timedelta(days=1)) for a, b in [*zip(starts, starts[1:], strict=False), (starts[0], starts[-1])]]
    return approx.distinct_pairs_between(spark.read.parquet(path), ranges)


def quarantine_summary_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rows of the stored quarantine per pickup month (NULL without a pickup time) and reject reason."""
    rejected = stored_quarantine(spark, data_dir, year)
    return (
        rejected.groupBy(month_start_of().alias("pickup_month"), "reject_reason")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .transform(small_sorted, "pickup_month", "reject_reason")
    )


def _monthly_features(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    """The feature table with each trip's pickup month."""
    rows = features.ml_ready_features(
        curated_trips(spark, data_dir, year), taxi_zones(spark, data_dir), keep=(PICKUP,)
    )
    return rows.withColumn("trip_month", month_start_of()).drop(PICKUP)


def model_drift_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Errors of the stored fare model per pickup month."""
    scored = stored_fare_model(spark, data_dir, year).transform(_monthly_features(spark, data_dir, year))
    by_month = evaluate.regression_metrics_by(scored, "trip_month", linear.FARE_LABEL, PREDICTED_FARE)
    return by_month.transform(small_sorted, "trip_month")


def feature_drift_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """How far each input of the fare model has shifted per pickup month from all rows, on which it is trained."""
    return drift.feature_shift(_monthly_features(spark, data_dir, year)).transform(small_sorted, "trip_month", "feature")


DEPLOYMENTS = "month int, deployed_at timestamp, path string, training_rows bigint"


def deployed_fare_model(spark: SparkSession, deployments: str, month: int) -> tuple[PipelineModel, int] | None:
    """The fare model that the run for ``month`` deployed last, and its number of training rows."""
    runs = [r for r in read_notes(spark, deployments, DEPLOYMENTS) if r["month"] == month]
    last = max(runs, key=lambda r: r["deployed_at"], default=None)
    return last and (PipelineModel.load(last["path"]), last["training_rows"])


def _deploy(spark: SparkSession, deployments: str, month: int, model: PipelineModel, training_rows: int) -> None:
    """Store a model and then note it, so that a run that is cut off deploys nothing."""
    path = f"{fresh_dir(spark, 'deployed')}/{FARE_MODEL}"
    model.write().save(path)
    add_note(spark, deployments, DEPLOYMENTS, month, dt.datetime.now(), path, training_rows)


def retrain_fare_model(
    spark: SparkSession, data_dir: str, month: int = 12, year: int = DEFAULT_YEAR, deployments: str | None = None
) -> DataFrame:
    """Fit the fare model on the months before ``month`` and deploy it if it beats the deployed one in that month.

    The deployed model is the one that the run for the month before left; if
    there was none, it is fitted on one month less. Both are judged on trips that
    neither has seen; the one with the lower root mean squared error is deployed.
    ``deployments`` is the table that lists what each run deployed: name one to
    carry on from month to month as files arrive, otherwise the lake's is used.
    """
    if not 3 <= month <= 12:
        raise ValueError("month must be 3 to 12, since both models need earlier trips of the year")
    deployments = deployments or f"{lake_dir(spark, data_dir)}/fare_deployments-{year}"
    rows = _monthly_features(spark, data_dir, year).persist()

    def fitted(before: int) -> tuple[PipelineModel, int]:
        past = rows.where(F.col("trip_month") < F.lit(dt.date(year, before, 1)))
        return linear.fit_linear_model(past, linear.FARE_LABEL), past.count()

    try:
        if deployed_fare_model(spark, deployments, month - 1) is None:
            _deploy(spark, deployments, month - 1, *fitted(month - 1))
        models = {"candidate": fitted(month), "deployed": deployed_fare_model(spark, deployments, month - 1)}
        unseen = rows.where(F.col("trip_month") == F.lit(dt.date(year, month, 1)))
        found = {}
        for name, (model, training_rows) in models.items():
            scored = evaluate.regression_metrics_by(
                model.transform(unseen), "trip_month", linear.FARE_LABEL, PREDICTED_FARE
            ).first()
            if scored is None:
                raise ValueError(f"no trips in {year}-{month:02d} to judge the models by")
            found[name] = (training_rows, scored["feature_rows"], scored["mae"], scored["rmse"])
    finally:
        rows.unpersist()
    better = "candidate" if found["candidate"][3] < found["deployed"][3] else "deployed"
    _deploy(spark, deployments, month, *models[better])
    return spark.createDataFrame(
        [(name, *figures, name == better) for name, figures in found.items()],
        "model string, training_rows bigint, holdout_rows bigint, mae double, rmse double, kept boolean",
    )


def landed_month_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every month of the feeds, then list each one's files, bytes and rows from file metadata."""
    raw = f"{fresh_dir(spark, 'raw')}/raw"
    feed = trip_feed(spark, data_dir)
    months = raw_zone.with_file_year_month(feed.select(SOURCE_FILE)).select("year", "month").distinct().dropna().collect()
    raw_zone.land_months(spark, feed, raw, sorted((m["year"], m["month"]) for m in months))
    return raw_zone.month_inventory(spark, raw).transform(small_sorted, "year", "month")


def published_table(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> str:
    """Folder of the lake's published table."""
    return f"{lake_dir(spark, data_dir)}/trips_published-{year}"


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The trips that the last complete run of :func:`publish_checked_months` published."""
    published = read_whole(spark, table)
    if published is None:
        raise ValueError(f"nothing has been published to {table}")
    return published


def publish_checked_months(
    spark: SparkSession, data_dir: str, max_reject_share: float = 0.1, year: int = DEFAULT_YEAR, table: str | None = None
) -> DataFrame:
    """Publish the trips of monthly files of which curation rejects at most ``max_reject_share``; hold back the others.

    Replaces the published table (at ``table``, or the lake's) by the trips of the published files alone and returns one
    row per file. :func:`read_published` shows the old table until the new one is complete.
    """
    feed = raw_zone.feed_year(conform_trips(trip_records(spark, data_dir)), year)
    rejected = F.count_if(reject_reason(year).isNotNull())
    files = feed.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("row_count"), rejected.alias("rejected_rows")).collect()
    # One row per monthly file.
    judged = []
    for name, rows, bad in sorted(files):
        good = bad / rows <= max_reject_share
        judged.append((name, rows, bad, "published" if good else "held", rows - bad if good else 0))
    published = feed.where(F.col(SOURCE_FILE).isin([name for name, *_, status, _ in judged if status == "published"]))
    tasks = write_tasks(spark, table_path(data_dir, TRIP_RECORDS))
    replace_whole(curate_trips(published, year), table or published_table(spark, data_dir, year), tasks)
    return spark.createDataFrame(
        judged, "source_file string, row_count bigint, rejected_rows bigint, status string, published_rows bigint"
    )


def deduplicate_curated_trips(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every curated trip once, with the first file that holds it and how often it was delivered."""
    feed = raw_zone.feed_year(conform_trips(trip_records(spark, data_dir)), year).where(passes_curation(year))
    return feed.groupBy(*TRIP_COLUMNS).agg(
        F.min(SOURCE_FILE).alias("first_file"), F.count(F.lit(1)).alias("copies")
    )


def year_over_year_by_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Curated trips and revenue per calendar month beside those of the year before."""
    before = curate_trips(raw_zone.raw_from_feed(read_table(spark, data_dir, TRIP_RECORDS_PRIOR), year - 1), year - 1)
    both = [
        trips.select(F.month(PICKUP).alias("month"), "total_amount", F.lit(now).alias("now"))
        for trips, now in ((curated_trips(spark, data_dir, year), True), (before, False))
    ]

    def revenue(of):
        return F.coalesce(dollars(sum_cents(F.when(of, F.col("total_amount")))), F.lit(0.0))

    now = F.col("now")
    totals = both[0].unionByName(both[1]).groupBy("month").agg(
        F.count_if(now).alias("trips"),
        F.count_if(~now).alias("prior_trips"),
        revenue(now).alias("revenue"),
        revenue(~now).alias("prior_revenue"),
    )
    change = F.try_divide(F.col("trips") - F.col("prior_trips"), F.col("prior_trips")) * 100
    return totals.withColumn("trips_change_pct", change).transform(small_sorted, "month")


# ---------------------------------------------------------------- reference SQL

REVENUE_OF_FIRST_MARCH_WEEK_SQL = (
    CURATED_TRIPS_CTE_SQL
    + """
SELECT payment_type, count(*) AS num_trips,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS ag_tip
FROM curated
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-07'
GROUP BY 1 ORDER BY total_revenue DESC
"""
)

QUARANTINE_BY_MONTH_SQL = """
WITH judged AS (
    SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
           CASE
               WHEN trip_distance IS NULL OR trip_distance <= 0 THEN 'distance'
               WHEN passenger_count IS NULL OR passenger_count NOT BETWEEN 1 AND 6 THEN 'passengers'
               WHEN fare_amount IS NULL OR fare_amount <= 0 THEN 'fare'
               WHEN total_amount IS NULL OR total_amount >= 500 THEN 'total'
               WHEN tpep_pickup_datetime IS NULL THEN 'pickup_missing'
               WHEN tpep_dropoff_datetime IS NULL THEN 'dropoff_missing'
               WHEN year(tpep_pickup_datetime) <> 2025 THEN 'pickup_year'
               WHEN year(tpep_dropoff_datetime) <> 2025 THEN 'dropoff_year'
           END AS reject_reason
    FROM trip_records
    WHERE source_file LIKE 'yellow_tripdata_2025-%'
)
SELECT pickup_month, reject_reason, count(*) AS rejected_rows
FROM judged WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""

TRIPS_ONCE_SQL = f"""
SELECT {TRIP_COLUMN_LIST_SQL}, min(source_file) AS first_file, count(*) AS copies
FROM trip_records
WHERE source_file LIKE 'yellow_tripdata_2025-%' AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 6
  AND fare_amount > 0 AND total_amount < 500
  AND year(tpep_pickup_datetime) = 2025 AND year(tpep_dropoff_datetime) = 2025
GROUP BY ALL
"""

YEAR_OVER_YEAR_SQL = """
WITH trips AS (
    SELECT 2025 AS y, source_file, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b,
           trip_distance, passenger_count, fare_amount, total_amount
    FROM trip_records
    UNION ALL
    SELECT 2024, source_file, tpep_pickup_datetime, tpep_dropoff_datetime,
           trip_distance, passenger_count, fare_amount, total_amount
    FROM trip_records_prior
),
kept AS (
    SELECT month(a) AS month, y, CAST(round(total_amount * 100) AS BIGINT) AS cents
    FROM trips
    WHERE source_file LIKE 'yellow_tripdata_' || y || '-%' AND trip_distance > 0 AND passenger_count BETWEEN 1 AND 6
      AND fare_amount > 0 AND total_amount < 500 AND year(a) = y AND year(b) = y
)
SELECT month, count(*) FILTER (y = 2025) AS trips, count(*) FILTER (y = 2024) AS prior_trips,
       CAST(coalesce(sum(cents) FILTER (y = 2025), 0) AS DOUBLE) / 100 AS revenue,
       CAST(coalesce(sum(cents) FILTER (y = 2024), 0) AS DOUBLE) / 100 AS prior_revenue,
       (trips - prior_trips) / nullif(prior_trips, 0) * 100 AS trips_change_pct
FROM kept GROUP BY 1 ORDER BY 1
"""

CHECKED_MONTHS_SQL = """
WITH files AS (
    SELECT source_file, count(*) AS row_count,
           count(*) - count(*) FILTER (
               trip_distance > 0 AND passenger_count BETWEEN 1 AND 6 AND fare_amount > 0 AND total_amount < 500
               AND year(tpep_pickup_datetime) = 2025 AND year(tpep_dropoff_datetime) = 2025
           ) AS rejected_rows
    FROM trip_records WHERE source_file LIKE 'yellow_tripdata_2025-%' GROUP BY 1
)
SELECT source_file, row_count, rejected_rows,
       CASE WHEN 10 * rejected_rows <= row_count THEN 'published' ELSE 'held' END AS status,
       CASE WHEN 10 * rejected_rows <= row_count THEN row_count - rejected_rows ELSE 0 END AS published_rows
FROM files
"""
