"""Approximate summaries stay inside their error bounds, checked by brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from farebox.functions.time import elapsed_seconds, hour_of
from farebox.operators import approx
from farebox.operators.reports import fare_per_mile
from farebox.plans.tables import curated_trips


def within_rank(values, v, q, tol=0.01):
    """``v`` is in the group and the share of values at or below it is within tol of q,
    allowing for ties: some rank occupied by ``v`` lies within tol of q."""
    s = sorted(values)
    lo = bisect.bisect_left(s, v)
    hi = bisect.bisect_right(s, v)
    if lo == hi:
        return False
    n = len(s)
    return (lo + 1) / n - tol <= q <= hi / n + tol


def test_duration_quantiles(spark, sf01):
    curated = curated_trips(spark, sf01)
    groups = defaultdict(list)
    for r in curated.select(hour_of().alias("h"), elapsed_seconds().alias("s")).collect():
        groups[r["h"]].append(r["s"])
    out = approx.approx_duration_quantiles_by_hour(curated).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r["hour"]]
        assert r["trips"] == len(vals)
        for q, col in ((0.5, "p50_secs"), (0.9, "p90_secs"), (0.99, "p99_secs")):
            assert within_rank(vals, r[col], q), (r["hour"], q)


def test_fare_per_mile_median(spark, odd):
    curated = curated_trips(spark, odd)
    groups = defaultdict(list)
    for r in curated.select(hour_of().alias("h"), fare_per_mile().alias("x")).collect():
        if r["x"] is not None:
            groups[r["h"]].append(r["x"])
    for r in approx.approx_fare_per_mile_median_by_hour(curated).collect():
        vals = groups.get(r["hour"], [])
        assert r["ratios"] == len(vals)
        if vals:
            assert within_rank(vals, r["median_fare_per_mile"], 0.5)
        else:
            assert r["median_fare_per_mile"] is None


def test_distinct_pairs_within_five_percent(spark, sf01):
    curated = curated_trips(spark, sf01)
    exact = {
        r["d"]: r["n"]
        for r in curated.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.countDistinct("PULocationID", "DOLocationID").alias("n"))
        .collect()
    }
    for r in approx.approx_distinct_pairs_by_day(curated).collect():
        n = exact.get(r["trip_date"], 0)
        assert abs(r["distinct_pairs"] - n) <= 0.05 * n, r
