"""Trip reports against their SQL statement of the same result."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tidewater.plans import trip_reports as tr

CASES = [
    (tr.daily_zone_trip_stats, tr.DAILY_ZONE_TRIP_STATS_SQL),
    (tr.hourly_pickups_by_borough, tr.HOURLY_PICKUPS_BY_BOROUGH_SQL),
    (tr.revenue_by_payment_month, tr.REVENUE_BY_PAYMENT_MONTH_SQL),
    (tr.top_od_pairs_monthly, tr.TOP_OD_PAIRS_MONTHLY_SQL),
    (tr.zone_rank_by_month, tr.ZONE_RANK_BY_MONTH_SQL),
    (tr.zone_month_over_month, tr.ZONE_MONTH_OVER_MONTH_SQL),
    (tr.rolling_7day_zone_trips, tr.ROLLING_7DAY_ZONE_TRIPS_SQL),
    (tr.zone_pair_borough_flows, tr.ZONE_PAIR_BOROUGH_FLOWS_SQL),
    (tr.airport_trip_summary, tr.AIRPORT_TRIP_SUMMARY_SQL),
    (tr.tip_rate_by_pickup_zone, tr.TIP_RATE_BY_PICKUP_ZONE_SQL),
    (tr.trip_duration_stats, tr.TRIP_DURATION_STATS_SQL),
    (tr.vendor_month_summary, tr.VENDOR_MONTH_SUMMARY_SQL),
    (tr.congestion_fee_daily, tr.CONGESTION_FEE_DAILY_SQL),
    (tr.monthly_kpi_report, tr.MONTHLY_KPI_REPORT_SQL),
    (tr.trip_distance_histogram, tr.TRIP_DISTANCE_HISTOGRAM_SQL),
    (tr.late_trip_rows, tr.LATE_TRIP_ROWS_SQL),
    (tr.total_amount_mismatch, tr.TOTAL_AMOUNT_MISMATCH_SQL),
    (tr.trips_per_file, tr.TRIPS_PER_FILE_SQL),
    (tr.column_null_profile, tr.COLUMN_NULL_PROFILE_SQL),
    (tr.dedupe_trips, tr.DEDUPE_TRIPS_SQL),
    (tr.trip_zone_enrichment, tr.TRIP_ZONE_ENRICHMENT_SQL),
    (tr.peak_trips_in_progress, tr.PEAK_TRIPS_IN_PROGRESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_trips_at_once(spark):
    times = [("09:10", "09:20"), ("09:20", "09:30"), ("09:50", "10:00"), ("11:30", "14:05"), ("11:40", "11:40"), ("11:50", "11:30")]
    trips = spark.createDataFrame(times, "b string, e string").selectExpr(
        *[f"CAST('2025-01-01 ' || {c} AS timestamp_ntz) AS {name}" for c, name in zip("be", (tr.tf.PICKUP, tr.tf.DROPOFF), strict=True)]
    )
    assert {r.hour.hour: r.peak_trips for r in tr.most_trips_at_once(trips).collect()} == {9: 1, 11: 1, 12: 1, 13: 1, 14: 1}
