"""Every job that SQL can state exactly agrees with its reference SQL in DuckDB.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from farebox.plans import curation, flow, landing, monitoring, reports, zones
from tests.oracle import assert_rows_match

CASES = [
    ("curate_trips", curation.curate_trips, curation.CURATED_TRIPS_SQL, False),
    ("build_curated_trips", curation.build_curated_trips, curation.CURATED_TABLE_SQL, False),
    ("curate_trips_basic", curation.curate_trips_basic, curation.CURATED_BASIC_SQL, False),
    ("quarantine_rejected_trips", curation.quarantine_rejected_trips, curation.QUARANTINE_SQL, False),
    ("curation_rejects_by_rule", curation.curation_rejects_by_rule, curation.REJECTS_BY_RULE_SQL, True),
    ("curated_trips_for_dates", curation.curated_trips_for_dates, curation.CURATED_FIRST_MARCH_WEEK_SQL, False),
    ("enrich_zones", zones.enrich_zones, zones.ENRICHED_TRIPS_SQL, False),
    ("ml_ready_features", zones.ml_ready_features, zones.ML_READY_SQL, False),
    ("build_ml_ready", zones.build_ml_ready, zones.ML_READY_SQL, False),
    ("unmatched_zone_locations", zones.unmatched_zone_locations, zones.UNMATCHED_ZONE_LOCATIONS_SQL, False),
    ("zone_lookup_duplicates", zones.zone_lookup_duplicates, zones.ZONE_LOOKUP_DUPLICATES_SQL, True),
    ("borough_revenue_matrix", zones.borough_revenue_matrix, zones.BOROUGH_REVENUE_MATRIX_SQL, False),
    ("hourly_revenue_by_borough", zones.hourly_revenue_by_borough, zones.HOURLY_REVENUE_BY_BOROUGH_SQL, True),
    ("land_month", landing.land_month, landing.LANDED_JANUARY_2025_SQL, False),
    ("scan_raw", landing.scan_raw, landing.RAW_2025_SQL, False),
    ("scan_raw_all_years", landing.scan_raw_all_years, landing.RAW_ALL_YEARS_SQL, False),
    ("raw_file_audit", landing.raw_file_audit, landing.RAW_FILE_AUDIT_SQL, True),
    ("monthly_refresh", landing.monthly_refresh, landing.REFRESHED_CURATED_TABLE_SQL, False),
    ("fare_per_mile_by_hour", reports.fare_per_mile_by_hour, reports.FARE_PER_MILE_BY_HOUR_SQL, True),
    ("fare_per_mile_by_day", reports.fare_per_mile_by_day, reports.FARE_PER_MILE_BY_DAY_SQL, True),
    ("distance_by_hour", reports.distance_by_hour, reports.DISTANCE_BY_HOUR_SQL, True),
    ("rush_hour", reports.rush_hour, reports.RUSH_HOUR_SQL, True),
    ("revenue_by_payment_type", reports.revenue_by_payment_type, reports.REVENUE_BY_PAYMENT_TYPE_SQL, True),
    ("vendor_performance", reports.vendor_performance, reports.VENDOR_PERFORMANCE_SQL, True),
    ("tip_percent_distribution", reports.tip_percent_distribution, reports.TIP_PERCENT_DISTRIBUTION_SQL, True),
    ("duration_distribution", reports.duration_distribution, reports.DURATION_DISTRIBUTION_SQL, True),
    ("top_location_pairs", reports.top_location_pairs, reports.TOP_LOCATION_PAIRS_SQL, True),
    ("location_revenue_matrix", reports.location_revenue_matrix, reports.LOCATION_REVENUE_MATRIX_SQL, True),
    ("trip_volume_by_day", reports.trip_volume_by_day, reports.TRIP_VOLUME_BY_DAY_SQL, True),
    ("trip_volume_by_month", reports.trip_volume_by_month, reports.TRIP_VOLUME_BY_MONTH_SQL, True),
    ("fare_components", reports.fare_components, reports.FARE_COMPONENTS_SQL, True),
    ("location_stats", reports.location_stats, reports.LOCATION_STATS_SQL, False),
    (
        "daily_revenue_by_payment_type",
        reports.daily_revenue_by_payment_type,
        reports.DAILY_REVENUE_BY_PAYMENT_TYPE_SQL,
        True,
    ),
    ("report_for_dates", monitoring.report_for_dates, monitoring.REVENUE_OF_FIRST_MARCH_WEEK_SQL, True),
    ("quarantine_summary_by_month", monitoring.quarantine_summary_by_month, monitoring.QUARANTINE_BY_MONTH_SQL, False),
    ("deduplicate_curated_trips", monitoring.deduplicate_curated_trips, monitoring.TRIPS_ONCE_SQL, False),
    ("year_over_year_by_month", monitoring.year_over_year_by_month, monitoring.YEAR_OVER_YEAR_SQL, True),
    ("publish_checked_months", monitoring.publish_checked_months, monitoring.CHECKED_MONTHS_SQL, False),
    ("trips_under_way_by_minute", flow.trips_under_way_by_minute, flow.TRIPS_UNDER_WAY_SQL, False),
    ("next_pickup_after_dropoff", flow.next_pickup_after_dropoff, flow.NEXT_PICKUP_SQL, False),
    ("unusual_days_by_zone", flow.unusual_days_by_zone, flow.UNUSUAL_DAYS_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_sf001(spark, sf01, name, job, sql, ordered):
    assert_rows_match(job(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_odd(spark, odd, name, job, sql, ordered):
    assert_rows_match(job(spark, odd), odd, sql, ordered=ordered)
