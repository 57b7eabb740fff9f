"""Dashboard reports over curated trips.

Each report is one grouping of the curated table. Several reports share a
grouping key, so each key has one *base* aggregate holding every measure its
reports need, and a report is a projection of its base; Catalyst drops the
measures a lone report does not use. ``dashboard_totals`` computes every base
in one pass (grouping sets), and ``reports_from_totals`` derives all fourteen
reports from it, with monthly volume rolled up from daily counts and location
stats from location-pair totals.

Money sums are exact integer cents; rounding is half away from
zero. Every grouping is a partial-then-final aggregate, so a hot key (one
location holding a tenth of trips) is combined inside each task before the
shuffle. Column names follow the source reports, including ``abg_fare_per_mile``
and ``ag_tip``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.money import cents, dollars, mean_parts, millionths, rounded_mean, round2, sum_cents
from farebox.functions.time import DROPOFF, PICKUP, date_of, elapsed_minutes, hour_of, month_start_of
from farebox.operators.ordering import small_sorted
from farebox.schema import CHARGE_COLUMNS


def row_count() -> Column:
    """``count(*)``: every row, repeated rows included."""
    return F.count(F.lit(1))


def fare_per_mile() -> Column:
    """``fare_amount / trip_distance``; NULL for a zero or NULL distance."""
    return F.try_divide(F.col("fare_amount"), F.nullif(F.col("trip_distance"), F.lit(0.0)))


# ---------------------------------------------------------------- base aggregates


def hourly_totals(curated: DataFrame) -> DataFrame:
    """Per pickup hour: trips, revenue in cents, distance, and fare-per-mile mean."""
    return curated.groupBy(hour_of().alias("hour")).agg(
        row_count().alias("trips"),
        sum_cents("total_amount").alias("revenue_cents"),
        *mean_parts("trip_distance", "distance"),
        F.avg("trip_distance").alias("mean_distance"),
        F.avg(fare_per_mile()).alias("fare_per_mile"),
    )


def daily_totals(curated: DataFrame) -> DataFrame:
    """Per pickup date: trips and the fare-per-mile mean."""
    return curated.groupBy(date_of().alias("trip_date")).agg(
        row_count().alias("total_trips"),
        F.avg(fare_per_mile()).alias("fare_per_mile"),
    )


def payment_totals(curated: DataFrame) -> DataFrame:
    """Per payment type: trips and the cents sum of every charge column."""
    return curated.groupBy("payment_type").agg(
        row_count().alias("num_trips"), *[sum_cents(c).alias(f"{c}_cents") for c in CHARGE_COLUMNS]
    )


def pair_totals(curated: DataFrame) -> DataFrame:
    """Per directed (pickup, dropoff) location pair: trips and revenue in cents."""
    return curated.groupBy("PULocationID", "DOLocationID").agg(
        row_count().alias("trip_count"), sum_cents("total_amount").alias("revenue_cents")
    )


# ---------------------------------------------------------------- hour reports


def fare_per_mile_by_hour(curated: DataFrame) -> DataFrame:
    """Unrounded mean of per-trip fare per mile for each pickup hour (a mean of ratios)."""
    return from_hourly_fare_per_mile(hourly_totals(curated))


def from_hourly_fare_per_mile(hourly: DataFrame) -> DataFrame:
    """``fare_per_mile_by_hour`` from hourly totals."""
    return hourly.select("hour", F.col("fare_per_mile").alias("abg_fare_per_mile")).transform(
        small_sorted, "hour"
    )


def distance_by_hour(curated: DataFrame) -> DataFrame:
    """Unrounded mean trip distance for each pickup hour."""
    return from_hourly_distance(hourly_totals(curated))


def from_hourly_distance(hourly: DataFrame) -> DataFrame:
    """``distance_by_hour`` from hourly totals."""
    return hourly.select("hour", F.col("mean_distance").alias("avg_distance")).transform(small_sorted, "hour")


def rush_hour(curated: DataFrame) -> DataFrame:
    """Trips, rounded revenue and rounded mean distance per pickup hour, all hours."""
    return from_hourly_rush(hourly_totals(curated))


def from_hourly_rush(hourly: DataFrame) -> DataFrame:
    """``rush_hour`` from hourly totals."""
    return hourly.select(
        "hour",
        "trips",
        dollars("revenue_cents").alias("total_revenue"),
        rounded_mean("distance_sum", "distance_n").alias("avg_distance"),
    ).transform(small_sorted, "hour")


# ---------------------------------------------------------------- date reports


def fare_per_mile_by_day(curated: DataFrame) -> DataFrame:
    """Mean fare per mile for each pickup date, rounded to cents."""
    return from_daily_fare_per_mile(daily_totals(curated))


def from_daily_fare_per_mile(daily: DataFrame) -> DataFrame:
    """``fare_per_mile_by_day`` from daily totals."""
    return daily.select("trip_date", round2("fare_per_mile").alias("avg_fare_per_mile")).transform(
        small_sorted, "trip_date"
    )


def trip_volume_by_day(curated: DataFrame) -> DataFrame:
    """Number of curated trips per pickup date; dates without trips are absent."""
    return from_daily_volume(daily_totals(curated))


def from_daily_volume(daily: DataFrame) -> DataFrame:
    """``trip_volume_by_day`` from daily totals."""
    return daily.select("trip_date", "total_trips").transform(small_sorted, "trip_date")


def trip_volume_by_month(curated: DataFrame) -> DataFrame:
    """Number of curated trips per pickup month (first day of the month, from the pickup time)."""
    return (
        curated.groupBy(month_start_of().alias("trip_month"))
        .agg(row_count().alias("total_trips"))
        .transform(small_sorted, "trip_month")
    )


def from_daily_monthly_volume(daily: DataFrame) -> DataFrame:
    """Monthly volume rolled up from daily counts (no second scan of the trips)."""
    return (
        daily.groupBy(F.trunc("trip_date", "month").alias("trip_month"))
        .agg(F.sum("total_trips").cast("long").alias("total_trips"))
        .transform(small_sorted, "trip_month")
    )


# ---------------------------------------------------------------- payment and vendor


def revenue_by_payment_type(curated: DataFrame) -> DataFrame:
    """Trips, rounded revenue and rounded tip total per payment type, largest revenue first."""
    return from_payment_revenue(payment_totals(curated))


def from_payment_revenue(payments: DataFrame) -> DataFrame:
    """``revenue_by_payment_type`` from payment totals."""
    return payments.select(
        "payment_type",
        "num_trips",
        dollars("total_amount_cents").alias("total_revenue"),
        dollars("tip_amount_cents").alias("ag_tip"),
    ).transform(small_sorted, F.col("total_revenue").desc_nulls_last(), F.col("payment_type").asc_nulls_first())


def fare_components(curated: DataFrame) -> DataFrame:
    """Per payment type, the rounded sum of each charge column under its own name."""
    return from_payment_components(payment_totals(curated))


def from_payment_components(payments: DataFrame) -> DataFrame:
    """``fare_components`` from payment totals."""
    return payments.select(
        "payment_type", *[dollars(f"{c}_cents").alias(c) for c in CHARGE_COLUMNS]
    ).transform(small_sorted, F.col("payment_type").asc_nulls_first())


def vendor_totals(curated: DataFrame) -> DataFrame:
    """Per vendor: trips and the earnings sum (cents) and count."""
    return curated.groupBy("VendorID").agg(
        row_count().alias("total_trips"),
        sum_cents("total_amount").alias("earning_cents"),
        F.count("total_amount").alias("earning_n"),
    )


def vendor_performance(curated: DataFrame) -> DataFrame:
    """Trips, rounded earnings and rounded mean earning per trip for each vendor."""
    return from_vendor_totals(vendor_totals(curated))


def from_vendor_totals(totals: DataFrame) -> DataFrame:
    """``vendor_performance`` from vendor totals."""
    return totals.select(
        "VendorID",
        "total_trips",
        dollars("earning_cents").alias("total_earning"),
        rounded_mean("earning_cents", "earning_n").alias("avg_earning_per_trip"),
    ).transform(small_sorted, F.col("total_earning").desc_nulls_last(), F.col("VendorID").asc_nulls_first())


# ---------------------------------------------------------------- distributions


def tip_percent() -> Column:
    """Tip as a percentage of the fare, rounded to 2 decimals; NULL for a zero fare."""
    return round2(F.try_divide(F.col("tip_amount"), F.nullif(F.col("fare_amount"), F.lit(0.0))) * 100)


def tip_percent_distribution(curated: DataFrame, n: int = 20) -> DataFrame:
    """Trip counts of the ``n`` highest tip percentages of the fare (tipped trips only)."""
    totals = curated.where(F.col("tip_amount") > 0).groupBy(tip_percent().alias("tip_percent")).agg(
        row_count().alias("trip_count")
    )
    return from_tip_totals(totals, n)


def from_tip_totals(totals: DataFrame, n: int = 20) -> DataFrame:
    """``tip_percent_distribution`` from per-percentage trip counts."""
    return totals.select("tip_percent", "trip_count").orderBy(F.col("tip_percent").desc_nulls_last()).limit(n)


def duration_distribution(curated: DataFrame) -> DataFrame:
    """Trip counts by whole elapsed minutes, over trips whose dropoff follows the pickup."""
    totals = (
        curated.where(F.col(DROPOFF) > F.col(PICKUP))
        .groupBy(elapsed_minutes().alias("trip_duration_min"))
        .agg(row_count().alias("trip_count"))
    )
    return from_duration_totals(totals)


def from_duration_totals(totals: DataFrame) -> DataFrame:
    """``duration_distribution`` from per-minute trip counts."""
    return totals.select("trip_duration_min", "trip_count").transform(small_sorted, "trip_duration_min")


# ---------------------------------------------------------------- locations


def top_location_pairs(curated: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` directed location pairs with most trips; ties by the ids ascending."""
    return from_pairs_top(pair_totals(curated), n)


def from_pairs_top(pairs: DataFrame, n: int = 10) -> DataFrame:
    """``top_location_pairs`` from location-pair totals."""
    return (
        pairs.select("PULocationID", "DOLocationID", "trip_count")
        .orderBy(
            F.col("trip_count").desc(),
            F.col("PULocationID").asc_nulls_first(),
            F.col("DOLocationID").asc_nulls_first(),
        )
        .limit(n)
    )


def location_revenue_matrix(curated: DataFrame, more_than: int = 50, n: int = 100) -> DataFrame:
    """Pairs with more than ``more_than`` trips, the ``n`` with most revenue, long form."""
    return from_pairs_matrix(pair_totals(curated), more_than, n)


def from_pairs_matrix(pairs: DataFrame, more_than: int = 50, n: int = 100) -> DataFrame:
    """``location_revenue_matrix`` from location-pair totals."""
    return (
        pairs.where(F.col("trip_count") > more_than)
        .orderBy(
            F.col("revenue_cents").desc_nulls_last(),
            F.col("PULocationID").asc_nulls_first(),
            F.col("DOLocationID").asc_nulls_first(),
        )
        .limit(n)
        .select("PULocationID", "DOLocationID", dollars("revenue_cents").alias("total_revenue"), "trip_count")
    )


def location_stats(curated: DataFrame) -> DataFrame:
    """Trips and rounded revenue per location, once as pickup and once as dropoff.

    The two roles come from one scan: location pairs are totalled first, then
    rolled up by each end, so the trips are read and shuffled once.
    """
    return from_pairs_location_stats(pair_totals(curated))


def from_pairs_location_stats(pairs: DataFrame) -> DataFrame:
    """``location_stats`` rolled up from location-pair totals by each end."""
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("LocationID")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("LocationID")),
            )
        ).alias("end"),
        "trip_count",
        "revenue_cents",
    )
    return (
        ends.groupBy(F.col("end.role").alias("role"), F.col("end.LocationID").alias("LocationID"))
        .agg(F.sum("trip_count").cast("long").alias("trip_count"), F.sum("revenue_cents").alias("revenue_cents"))
        .select("role", "LocationID", "trip_count", dollars("revenue_cents").alias("total_revenue"))
        .transform(small_sorted, "role", F.col("LocationID").asc_nulls_first())
    )


def borough_revenue_matrix(enriched: DataFrame) -> DataFrame:
    """Trips and rounded revenue between pickup and dropoff boroughs, largest revenue first."""
    return (
        enriched.groupBy("pickup_borough", "dropoff_borough")
        .agg(row_count().alias("trip_count"), sum_cents("total_amount").alias("revenue_cents"))
        .select("pickup_borough", "dropoff_borough", "trip_count", dollars("revenue_cents").alias("total_revenue"))
        .transform(
            small_sorted,
            F.col("total_revenue").desc_nulls_last(),
            F.col("pickup_borough").asc_nulls_first(),
            F.col("dropoff_borough").asc_nulls_first(),
        )
    )


def hourly_revenue_by_borough(enriched: DataFrame) -> DataFrame:
    """Trips, rounded revenue and rounded mean distance per pickup borough and pickup hour.

    Reads zone-enriched trips, so a trip whose pickup id is listed twice in the
    lookup counts once per listing, as in the borough matrix.
    """
    totals = enriched.groupBy("pickup_borough", hour_of().alias("hour")).agg(
        row_count().alias("trip_count"),
        sum_cents("total_amount").alias("revenue_cents"),
        *mean_parts("trip_distance", "distance"),
    )
    return totals.select(
        "pickup_borough",
        "hour",
        "trip_count",
        dollars("revenue_cents").alias("total_revenue"),
        rounded_mean("distance_sum", "distance_n").alias("avg_distance"),
    ).transform(small_sorted, F.col("pickup_borough").asc_nulls_first(), "hour")


def daily_revenue_by_payment_type(curated: DataFrame) -> DataFrame:
    """Trips, rounded revenue and rounded tip total per pickup date and payment type."""
    totals = curated.groupBy(date_of().alias("trip_date"), "payment_type").agg(
        row_count().alias("num_trips"),
        sum_cents("total_amount").alias("revenue_cents"),
        sum_cents("tip_amount").alias("tip_cents"),
    )
    return totals.select(
        "trip_date",
        "payment_type",
        "num_trips",
        dollars("revenue_cents").alias("total_revenue"),
        dollars("tip_cents").alias("tip_total"),
    ).transform(small_sorted, "trip_date", F.col("payment_type").asc_nulls_first())


# ---------------------------------------------------------------- one-pass dashboard

# Grouping columns of the one-pass dashboard aggregate, in grouping_id() bit order.
DASHBOARD_KEYS = (
    "hour",
    "trip_date",
    "payment_type",
    "VendorID",
    "tipped",
    "tip_percent",
    "forward",
    "trip_duration_min",
    "PULocationID",
    "DOLocationID",
)

# The grouping sets: one per report base.
DASHBOARD_SETS = {
    "hour": ("hour",),
    "date": ("trip_date",),
    "payment": ("payment_type",),
    "vendor": ("VendorID",),
    "tip": ("tipped", "tip_percent"),
    "duration": ("forward", "trip_duration_min"),
    "pair": ("PULocationID", "DOLocationID"),
}


def grouping_set_id(columns: tuple[str, ...]) -> int:
    """``grouping_id()`` of a set: one bit per key, set when the key is not grouped."""
    n = len(DASHBOARD_KEYS)
    return sum(1 << (n - 1 - i) for i, key in enumerate(DASHBOARD_KEYS) if key not in columns)


def dashboard_totals(curated: DataFrame) -> DataFrame:
    """Every report base from a single scan, as grouping sets of one aggregation.

    Each trip is expanded once per grouping set and combined inside its task,
    so the curated table is read once and only small per-key totals are
    shuffled. Amounts become whole cents before that, once for each trip and not
    once for each set. The ``_set`` column tells the sets apart.
    """
    keyed = curated.select(
        hour_of().alias("hour"),
        date_of().alias("trip_date"),
        "payment_type",
        "VendorID",
        (F.col("tip_amount") > 0).alias("tipped"),
        tip_percent().alias("tip_percent"),
        (F.col(DROPOFF) > F.col(PICKUP)).alias("forward"),
        elapsed_minutes().alias("trip_duration_min"),
        "PULocationID",
        "DOLocationID",
        fare_per_mile().alias("_ratio"),
        "trip_distance",
        millionths("trip_distance").alias("_distance"),
        "total_amount",
        *[cents(c).alias(f"_{c}_cents") for c in CHARGE_COLUMNS],
    )
    return keyed.groupingSets([list(v) for v in DASHBOARD_SETS.values()], *DASHBOARD_KEYS).agg(
        F.grouping_id().alias("_set"),
        row_count().alias("trips"),
        F.sum("_distance").alias("distance_sum"),
        (F.count("_distance") * 10_000).alias("distance_n"),
        F.avg("trip_distance").alias("mean_distance"),
        F.sum("_ratio").alias("ratio_sum"),
        F.count("_ratio").alias("ratio_n"),
        F.count("total_amount").alias("total_n"),
        *[F.sum(f"_{c}_cents").alias(f"{c}_cents") for c in CHARGE_COLUMNS],
    )


def _set(totals: DataFrame, name: str) -> DataFrame:
    return totals.where(F.col("_set") == grouping_set_id(DASHBOARD_SETS[name]))


def _mean_ratio() -> Column:
    return F.try_divide(F.col("ratio_sum"), F.col("ratio_n"))


def reports_from_totals(totals: DataFrame) -> dict[str, DataFrame]:
    """The fourteen dashboard reports as projections of ``dashboard_totals``."""
    hourly = _set(totals, "hour").select(
        "hour",
        "trips",
        F.col("total_amount_cents").alias("revenue_cents"),
        "distance_sum",
        "distance_n",
        "mean_distance",
        _mean_ratio().alias("fare_per_mile"),
    )
    daily = _set(totals, "date").select(
        "trip_date", F.col("trips").alias("total_trips"), _mean_ratio().alias("fare_per_mile")
    )
    payments = _set(totals, "payment").select(
        "payment_type", F.col("trips").alias("num_trips"), *[f"{c}_cents" for c in CHARGE_COLUMNS]
    )
    vendors = _set(totals, "vendor").select(
        "VendorID",
        F.col("trips").alias("total_trips"),
        F.col("total_amount_cents").alias("earning_cents"),
        F.col("total_n").alias("earning_n"),
    )
    tips = _set(totals, "tip").where(F.col("tipped")).select("tip_percent", F.col("trips").alias("trip_count"))
    durations = _set(totals, "duration").where(F.col("forward")).select(
        "trip_duration_min", F.col("trips").alias("trip_count")
    )
    pairs = _set(totals, "pair").select(
        "PULocationID",
        "DOLocationID",
        F.col("trips").alias("trip_count"),
        F.col("total_amount_cents").alias("revenue_cents"),
    )
    return {
        "fare_per_mile_by_hour": from_hourly_fare_per_mile(hourly),
        "fare_per_mile_by_day": from_daily_fare_per_mile(daily),
        "distance_by_hour": from_hourly_distance(hourly),
        "rush_hour": from_hourly_rush(hourly),
        "revenue_by_payment_type": from_payment_revenue(payments),
        "vendor_performance": from_vendor_totals(vendors),
        "tip_percent_distribution": from_tip_totals(tips),
        "duration_distribution": from_duration_totals(durations),
        "top_location_pairs": from_pairs_top(pairs),
        "location_revenue_matrix": from_pairs_matrix(pairs),
        "trip_volume_by_day": from_daily_volume(daily),
        "trip_volume_by_month": from_daily_monthly_volume(daily),
        "fare_components": from_payment_components(payments),
        "location_stats": from_pairs_location_stats(pairs),
    }


def all_reports(curated: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard report from one pass over ``curated``.

    The totals are small (one row per hour, date, payment type, vendor, tip
    percentage, duration minute and location pair); persist them when more
    than one report is computed.
    """
    return reports_from_totals(dashboard_totals(curated))
