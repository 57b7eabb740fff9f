"""How far the inputs of a model have shifted from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERS = ("trip_distance", "passenger_count", "pickup_hour")
TEXTS = ("pickup_borough", "dropoff_borough")


def feature_shift(features: DataFrame, month: str = "trip_month") -> DataFrame:
    """Compare each month's distribution of every feature with that of all rows: 0 is the same, 1 apart.

    Numbers are compared by the largest difference of their cumulative shares
    (Kolmogorov-Smirnov), texts by half the summed differences of their shares
    (total variation). Rows are counted by value first, so the ordered sums run
    over distinct values: tenths or hundredths of a mile at most.
    """
    pairs = [f"'{c}', CAST({c} AS DOUBLE), CAST(NULL AS STRING)" for c in NUMBERS]
    pairs += [f"'{c}', CAST(NULL AS DOUBLE), {c}" for c in TEXTS]
    values = features.select(month, F.expr(f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, number, text)"))
    counts = values.groupBy(month, "feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    # One entry for each month, so that every value has the sums of all months.
    totals = counts.groupBy(month, "feature").agg(F.sum("n").alias("feature_rows"))
    months = [r[0] for r in totals.select(month).distinct().orderBy(month).collect()]
    if not months:
        return totals.select(month, "feature", "feature_rows", F.lit(0.0).alias("shift"))
    by_value = counts.groupBy("feature", "number", "text").agg(
        *[F.sum(F.when(F.col(month).eqNullSafe(F.lit(m)), F.col("n")).otherwise(0)).alias(f"m{i}") for i, m in enumerate(months)],
        F.sum("n").alias("all"),
    )
    up_to = Window.partitionBy("feature").orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("feature")
    numeric = F.col("feature").isin(*NUMBERS)
    names = [*[f"m{i}" for i in range(len(months))], "all"]
    shares = by_value.select(
        "feature", *[(F.when(numeric, F.sum(c).over(up_to)).otherwise(F.col(c)) / F.sum(c).over(whole)).alias(c) for c in names]
    )
    apart = {c: F.abs(F.col(c) - F.col("all")) for c in names[:-1]}
    shifts = shares.groupBy("feature").agg(
        *[F.when(F.first(numeric), F.max(gap)).otherwise(F.sum(gap) / 2).alias(c) for c, gap in apart.items()]
    )
    entries = F.array(*[F.struct(F.lit(m).alias(month), F.col(f"m{i}").alias("shift")) for i, m in enumerate(months)])
    shifts = shifts.select("feature", F.inline(entries))
    return totals.join(shifts, [month, "feature"]).select(month, "feature", "feature_rows", "shift")
