"""Where cabs are needed and when: trips under way, waits for the next fare, and unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.time import DROPOFF, PICKUP, date_of, hour_of


def _next_full_minute(time: str) -> Column:
    """The time itself or the first full minute after it (``date_trunc`` would convert it to the session's zone)."""
    minute = F.expr(f"{time} - make_dt_interval(0, 0, 0, extract(SECOND FROM {time}))")
    return F.when(minute < F.col(time), minute + F.expr("INTERVAL 1 MINUTE")).otherwise(minute)


def _seconds(interval: Column) -> Column:
    """An interval in seconds, with the exact fraction."""
    return interval.cast("interval second").cast("decimal(18,6)")


def trips_under_way_by_minute(trips: DataFrame) -> DataFrame:
    """How many trips are under way at each full minute, by pickup location (NULL is one of its own).

    A trip counts from its pickup up to, but not at, its dropoff. Each trip adds
    one at its first full minute and takes it away at the first one after it, so
    what is shuffled and summed up is at most one row for each location and
    minute, however many trips there are and however long they last.
    """
    covered = trips.select("PULocationID", _next_full_minute(PICKUP).alias("start"), _next_full_minute(DROPOFF).alias("stop"))
    covered = covered.where("start < stop")
    steps = covered.select("PULocationID", F.expr("inline(array(struct(start AS minute, 1L AS step), struct(stop AS minute, -1L AS step)))"))
    changes = steps.groupBy("PULocationID", "minute").agg(F.sum("step").alias("step")).where("step != 0")
    in_order = Window.partitionBy("PULocationID").orderBy("minute")
    running = changes.select(
        "PULocationID",
        "minute",
        F.sum("step").over(in_order).alias("trips"),
        F.lead("minute").over(in_order).alias("until"),
    ).where("trips > 0")
    minutes = F.expr("explode(sequence(minute, until - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE))")
    return running.select("PULocationID", minutes.alias("minute"), "trips")


def next_pickup_after_dropoff(trips: DataFrame) -> DataFrame:
    """Per location and hour of dropoff: dropoffs, those with a later pickup there, and the mean wait for it in minutes.

    The next pickup is mostly within the same hour, so each location's hours are
    searched side by side; what finds none there waits for the first pickup of
    the hours after it, of which there is one row each. Both searches go back in
    time and carry the earliest pickup so far along, so their work grows with the
    number of rows: a window that reaches forward to its end would be gone
    through again for every row.
    """
    ends = F.when(F.col(DROPOFF) > F.col(PICKUP), F.col("DOLocationID"))
    events = trips.select(
        F.inline(
            F.array(
                F.struct(F.col("PULocationID").alias("LocationID"), F.col(PICKUP).alias("time"), F.lit(False).alias("ended")),
                F.struct(ends.alias("LocationID"), F.col(DROPOFF).alias("time"), F.lit(True).alias("ended")),
            )
        )
    ).where("LocationID IS NOT NULL")
    events = events.withColumn("start", F.expr("time - make_dt_interval(0, 0, extract(MINUTE FROM time), extract(SECOND FROM time))"))
    # At the same moment pickups come first, so that a dropoff finds them.
    within = Window.partitionBy("LocationID", "start").orderBy(F.desc("time"), "ended")
    later = Window.partitionBy("LocationID").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
    pickup = F.when(~F.col("ended"), F.col("time"))
    unmet = F.col("ended") & F.col("next").isNull()
    hours = (
        events.withColumn("next", F.min(pickup).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("LocationID", "start")
        .agg(
            F.min(pickup).alias("first"),
            F.count_if("ended").alias("dropoffs"),
            F.count_if(unmet).alias("unmet"),
            _seconds(F.sum(F.when(F.col("ended"), F.col("next") - F.col("time")))).alias("waited"),
            _seconds(F.sum(F.when(unmet, F.col("time") - F.col("start")))).alias("past_start"),
        )
        .withColumn("later", F.min("first").over(later))
        .where("dropoffs > 0")
    )
    waited_on = _seconds(F.col("later") - F.col("start")) * F.col("unmet") - F.col("past_start")
    return (
        hours.groupBy("LocationID", hour_of("start").alias("hour"))
        .agg(
            F.sum("dropoffs").alias("dropoffs"),
            F.sum(F.col("dropoffs") - F.when(F.col("later").isNull(), F.col("unmet")).otherwise(0)).alias("followed"),
            F.sum(F.coalesce("waited", F.lit(0)) + F.coalesce(waited_on, F.lit(0))).cast("double").alias("waited"),
        )
        .select("LocationID", "hour", "dropoffs", "followed", (F.col("waited") / 60 / F.nullif("followed", F.lit(0))).alias("avg_wait_mins"))
    )


def unusual_days_by_zone(trips: DataFrame, times: float = 5) -> DataFrame:
    """Dates on which a location's pickups are further from the weekday's median than ``times`` the median deviation.

    Dates without pickups count as 0, from the first to the last pickup date of
    all trips. A deviation below 1 counts as 1. After the daily counts, the
    table has one row for each location and date.
    """
    daily = trips.groupBy("PULocationID", date_of().alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    by_zone = daily.groupBy("PULocationID").agg(
        F.map_from_entries(F.collect_list(F.struct("trip_date", "trips"))).alias("counts"),
        F.min("trip_date").alias("first"),
        F.max("trip_date").alias("last"),
    )
    everywhere = Window.partitionBy()  # one row for each location
    dates = F.sequence(F.min("first").over(everywhere), F.max("last").over(everywhere))
    filled = (
        by_zone.select("PULocationID", "counts", dates.alias("dates"))
        .where("PULocationID IS NOT NULL")
        .select("PULocationID", "counts", F.explode("dates").alias("trip_date"))
        .select("PULocationID", "trip_date", F.coalesce(F.try_element_at("counts", F.col("trip_date")), F.lit(0)).alias("trips"))
    )
    weekday = Window.partitionBy("PULocationID", F.dayofweek("trip_date"))
    usual = filled.withColumn("usual_trips", F.median("trips").over(weekday))
    apart = F.abs(F.col("trips") - F.col("usual_trips"))
    spread = usual.withColumn("spread", F.median(apart).over(weekday))
    return spread.where(apart > times * F.greatest("spread", F.lit(1.0)))
