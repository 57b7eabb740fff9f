"""Running report totals kept up to date as monthly files arrive.

The aggregation state (one row per date or hour) lives in the checkpoint's
state store, so totals carry across restarts and a file already committed is
never counted again. No watermark is set: a late trip in a later month's file
still adds to its own date. Each batch publishes the whole, small result table
(complete mode) by overwriting the output folder, which makes a retried batch
harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farebox.functions.money import dollars, mean_parts, rounded_mean, sum_cents
from farebox.functions.rules import DEFAULT_YEAR
from farebox.functions.time import date_of, hour_of
from farebox.operators.curate import curate_trips
from farebox.operators.ordering import small_sorted
from farebox.streaming.ingest import raw_month_stream


def _publish(out: str, finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out)

    return write


def _start(
    totals: DataFrame, out: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame], every: str | None
) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_publish(out, finish))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_totals(totals: DataFrame, out: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame]) -> None:
    """Bring running totals up to date with the files that have arrived, and write what ``finish`` makes of them."""
    _start(totals, out, checkpoint, finish, None).awaitTermination()


def daily_volume_totals(spark: SparkSession, raw: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Streaming per-date counts of curated trips."""
    curated = curate_trips(raw_month_stream(spark, raw, year), year)
    return curated.groupBy(date_of().alias("trip_date")).agg(F.count(F.lit(1)).alias("total_trips"))


def hourly_totals(spark: SparkSession, raw: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Streaming per-hour trips, revenue (cents) and distance of curated trips."""
    curated = curate_trips(raw_month_stream(spark, raw, year), year)
    return curated.groupBy(hour_of().alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        sum_cents("total_amount").alias("revenue_cents"),
        *mean_parts("trip_distance", "distance"),
    )


def start_trip_volume_by_day(
    spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR, every: str = "1 hour"
) -> StreamingQuery:
    """Keep the per-date counts at ``out`` current, checking for files every ``every``."""
    return _start(daily_volume_totals(spark, raw, year), out, checkpoint, _daily_finish, every)


def start_rush_hour(
    spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR, every: str = "1 hour"
) -> StreamingQuery:
    """Keep the per-hour report at ``out`` current, checking for files every ``every``."""
    return _start(hourly_totals(spark, raw, year), out, checkpoint, _hourly_finish, every)


def _daily_finish(batch: DataFrame) -> DataFrame:
    return batch.select("trip_date", F.col("total_trips").cast("long"))


def stream_trip_volume_by_day(
    spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Bring the per-date curated trip counts up to date; return them ordered by date."""
    run_totals(daily_volume_totals(spark, raw, year), out, checkpoint, _daily_finish)
    return spark.read.parquet(out).transform(small_sorted, "trip_date")


def _hourly_finish(batch: DataFrame) -> DataFrame:
    return batch.select(
        "hour",
        F.col("trips").cast("long"),
        dollars("revenue_cents").alias("total_revenue"),
        rounded_mean("distance_sum", "distance_n").alias("avg_distance"),
    )


def stream_rush_hour(spark: SparkSession, raw: str, out: str, checkpoint: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Bring per-hour trips, revenue and mean distance up to date; return them ordered by hour."""
    run_totals(hourly_totals(spark, raw, year), out, checkpoint, _hourly_finish)
    return spark.read.parquet(out).transform(small_sorted, "hour")
