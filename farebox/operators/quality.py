"""Data-quality checks on raw files, curation outcomes and the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.rules import DEFAULT_YEAR, reject_reason
from farebox.functions.time import PICKUP
from farebox.operators.ordering import small_sorted
from farebox.sources.layout import SOURCE_FILE
from farebox.sources.raw_zone import with_file_year_month


def curation_rejects_by_rule(raw: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per monthly file and broken rule: rejected rows, and the file's total rows.

    One aggregation by (file, reason) counts kept rows under a NULL reason; a
    window over that small result adds each file's total before the kept rows
    are dropped, so the raw rows are read and shuffled once.
    """
    counts = raw.groupBy(SOURCE_FILE, reject_reason(year).alias("reject_reason")).agg(
        F.count(F.lit(1)).alias("rejected_rows")
    )
    per_file = Window.partitionBy(SOURCE_FILE)
    return (
        counts.withColumn("total_rows", F.sum("rejected_rows").over(per_file).cast("long"))
        .where(F.col("reject_reason").isNotNull())
        .select(SOURCE_FILE, "reject_reason", "rejected_rows", "total_rows")
        .transform(small_sorted, SOURCE_FILE, "reject_reason")
    )


def raw_file_audit(feed: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Per monthly file: rows, missing pickups, out-of-month rows, repeated rows, pickup span.

    Repeated rows are counted exactly, with NULL equal to NULL: equal rows share
    a hash, so hashes are counted first, and only rows whose hash occurs more
    than once in their file are compared on all columns. So the shuffle of all
    rows carries no more than a hash. ``row_hash`` replaces the hash of all columns.
    """
    cols = [c for c in feed.columns if c != SOURCE_FILE]
    hashed = feed.withColumn("_hash", F.xxhash64(*cols) if row_hash is None else row_hash)
    counts = hashed.groupBy(F.col(SOURCE_FILE).alias("_in"), F.col("_hash").alias("_same")).count()
    suspects = counts.where("count > 1").select("_in", "_same")
    on = F.col(SOURCE_FILE).eqNullSafe(F.col("_in")) & (F.col("_hash") == F.col("_same"))
    repeats = (
        hashed.join(suspects, on, "left_semi")
        .groupBy(SOURCE_FILE, *cols)
        .agg((F.count(F.lit(1)) - 1).alias("_more"))
        .groupBy(F.col(SOURCE_FILE).alias("_file"))
        .agg(F.sum("_more").alias("_more"))
    )
    pickup = F.col(PICKUP)
    in_file_month = (F.year(pickup) == F.col("year")) & (F.month(pickup) == F.col("month"))
    out_of_month = pickup.isNotNull() & ~F.coalesce(in_file_month, F.lit(False))
    files = (
        with_file_year_month(feed)
        .groupBy(SOURCE_FILE, "year", "month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(pickup.isNull()).alias("null_pickups"),
            F.count_if(out_of_month).alias("out_of_month_rows"),
            F.min(pickup).alias("min_pickup"),
            F.max(pickup).alias("max_pickup"),
        )
    )
    return (
        files.join(repeats, F.col(SOURCE_FILE).eqNullSafe(F.col("_file")), "left")
        .select(
            SOURCE_FILE,
            "year",
            "month",
            "row_count",
            "null_pickups",
            "out_of_month_rows",
            F.coalesce("_more", F.lit(0)).cast("long").alias("repeated_rows"),
            "min_pickup",
            "max_pickup",
        )
        .transform(small_sorted, SOURCE_FILE)
    )


def zone_lookup_duplicates(zones: DataFrame) -> DataFrame:
    """Location ids listed more than once, with row count and distinct non-NULL boroughs."""
    return (
        zones.where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.count(F.lit(1)).alias("zone_rows"), F.countDistinct("Borough").alias("distinct_boroughs"))
        .where(F.col("zone_rows") >= 2)
        .transform(small_sorted, "LocationID")
    )


def unmatched_zone_locations(curated: DataFrame, zones: DataFrame) -> DataFrame:
    """Location ids of curated trips the lookup lacks (``missing``) or gives no borough.

    Trips are first counted per (role, id), a small result, and only that is
    joined to a per-id summary of the lookup; the trips are never joined.
    """
    ends = curated.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("LocationID")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("LocationID")),
            )
        ).alias("end")
    ).select("end.role", "end.LocationID")
    counts = ends.groupBy("role", "LocationID").agg(F.count(F.lit(1)).alias("trip_count"))
    lookup = zones.groupBy("LocationID").agg(F.count("Borough").alias("_boroughs")).where(F.col("LocationID").isNotNull())
    joined = counts.join(lookup, "LocationID", "left")
    issue = F.when(F.col("_boroughs").isNull(), F.lit("missing")).when(F.col("_boroughs") == 0, F.lit("no_borough"))
    return (
        joined.select("role", "LocationID", issue.alias("issue"), "trip_count")
        .where(F.col("issue").isNotNull())
        .transform(small_sorted, "role", F.col("LocationID").asc_nulls_first())
    )
