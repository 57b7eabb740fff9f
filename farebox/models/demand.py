"""Forecasting pickups by location, weekday and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.time import PICKUP, date_of, hour_of

# The location's mean over all days counts like this many days of the weekday itself.
PRIOR_DAYS = 8


def fit_demand(trips: DataFrame, first: dt.date, until: dt.date) -> DataFrame:
    """Expected pickups of every location per weekday (1 is Sunday) and hour, from trips of ``first`` up to before ``until``.

    The mean of the weekday, days without pickups included, is drawn towards the
    location's mean in that hour over all days, the more so the fewer weeks there are.
    """
    days = [first + dt.timedelta(days=i) for i in range((until - first).days)]
    on = {weekday: sum(d.isoweekday() % 7 + 1 == weekday for d in days) for weekday in range(1, 8)}
    past = trips.where(F.col("PULocationID").isNotNull() & date_of().between(F.lit(first), F.lit(days[-1])))
    counts = past.groupBy("PULocationID", hour_of().alias("hour")).agg(
        *[F.count_if(F.dayofweek(PICKUP) == weekday).alias(f"n{weekday}") for weekday in on], F.count(F.lit(1)).alias("n")
    )
    hours = past.select("PULocationID").distinct().select("PULocationID", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    counts = hours.withColumn("hour", F.col("hour").cast("long")).join(counts, ["PULocationID", "hour"], "left").na.fill(0)
    usual = F.col("n") / len(days)
    expected = [
        F.struct(F.lit(weekday).alias("weekday"), ((F.col(f"n{weekday}") + PRIOR_DAYS * usual) / (n + PRIOR_DAYS)).alias("expected"))
        for weekday, n in on.items()
    ]
    return counts.select("PULocationID", "hour", F.inline(F.array(*expected)))


def forecast(model: DataFrame, trips: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Actual and predicted pickups of every location that the model knows, for each hour from ``first`` to ``last``."""
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date")
    hours = model.select("PULocationID", "hour").distinct().select("PULocationID", dates, "hour").withColumn("weekday", F.dayofweek("pickup_date"))
    actual = trips.where(date_of().between(F.lit(first), F.lit(last)))
    actual = actual.groupBy("PULocationID", date_of().alias("pickup_date"), hour_of().alias("hour")).agg(F.count(F.lit(1)).alias("pickups"))
    return (
        hours.join(model, ["PULocationID", "weekday", "hour"])
        .join(actual, ["PULocationID", "pickup_date", "hour"], "left")
        .select("PULocationID", "pickup_date", "hour", F.coalesce("pickups", F.lit(0)).alias("pickups"), F.col("expected").alias("predicted_pickups"))
    )
