"""Exact cent arithmetic against Python decimals on many random groups."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from farebox.functions.money import dollars, round2, rounded_mean, sum_cents


def test_sums_and_rounded_means_are_exact(spark):
    rng = random.Random(7)
    rows = []
    for group in range(400):
        size = rng.randint(1, 40)
        for _ in range(size):
            cents = rng.choice([rng.randint(-50_000, 50_000), rng.randint(0, 3), 5, -5, 15, 25])
            rows.append((group, None if rng.random() < 0.05 else cents / 100))
        if group % 7 == 0:
            rows.append((group, 0.01))
            rows.append((group, 0.02))
    df = spark.createDataFrame(rows, "g int, amount double")
    got = {
        r["g"]: r
        for r in df.groupBy("g")
        .agg(sum_cents("amount").alias("s"), F.count("amount").alias("n"))
        .select("g", dollars("s").alias("total"), rounded_mean("s", "n").alias("mean"))
        .collect()
    }
    by_group: dict[int, list[Decimal]] = {}
    for g, amount in rows:
        by_group.setdefault(g, [])
        if amount is not None:
            by_group[g].append(Decimal(str(amount)))
    for g, values in by_group.items():
        if not values:
            assert got[g]["total"] is None and got[g]["mean"] is None
            continue
        total = sum(values)
        mean = (total / len(values)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[g]["total"] == float(total), g
        assert got[g]["mean"] == float(mean), g


def test_round2_rounds_the_scaled_double_half_away_from_zero(spark):
    values = [0.125, -0.125, 1.005, 2.675, 12.5, 7.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    expected = [
        None if v is None else float((Decimal(v * 100)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100
        for v in values
    ]
    assert got == expected
    assert got[2] == 1.0 and got[3] == 2.68


def test_amounts_without_a_cent_value_count_as_missing(spark):
    df = spark.createDataFrame([(1, 1.25), (1, float("nan")), (1, float("inf")), (1, 1e300)], "g int, amount double")
    row = df.groupBy("g").agg(sum_cents("amount").alias("s")).first()
    assert row["s"] == 125


def test_mean_of_a_measure_is_rounded_once_and_skips_nan(spark):
    from farebox.functions.money import mean_parts

    rows = spark.createDataFrame([(0.004,), (0.006,), (0.006,), (float("nan"),), (None,)], "miles double")
    mean = rows.agg(*mean_parts("miles", "miles")).select(rounded_mean("miles_sum", "miles_n"))
    assert mean.first()[0] == 0.01
