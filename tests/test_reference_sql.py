"""Each Spark plan equals its independent SQL statement run in DuckDB."""

import pytest

from parcelflow.plans import analytics as an
from parcelflow.plans import models as md
from parcelflow.plans import reference_sql as ref
from parcelflow.plans import reports as rp
from tests.oracle import assert_same_rows

CASES = [
    ("processed_deliveries", md.processed_deliveries_job, ref.PROCESSED_DELIVERIES, False),
    ("processed_events", md.processed_events_job, ref.PROCESSED_EVENTS, False),
    ("staged_deliveries", md.staged_deliveries_job, ref.STAGED_DELIVERIES, False),
    ("fact_delivery", md.fact_delivery_job, ref.FACT_DELIVERY, False),
    ("fact_delivery_event", md.fact_delivery_event_job, ref.FACT_DELIVERY_EVENT, False),
    ("dim_driver", md.dim_driver_job, ref.DIM_DRIVER, False),
    ("dim_vehicle", md.dim_vehicle_job, ref.DIM_VEHICLE, False),
    ("dim_location", md.dim_location_job, ref.DIM_LOCATION, False),
    ("dim_date", md.dim_date_job, ref.DIM_DATE, False),
    ("logistics_daily_metrics", md.logistics_daily_metrics_job, ref.LOGISTICS_DAILY_METRICS, False),
    ("delivery_delay_summary", md.delivery_delay_summary_job, ref.DELIVERY_DELAY_SUMMARY, False),
    ("daily_performance", rp.daily_performance_job, ref.DAILY_PERFORMANCE, True),
    ("zone_delay_ranking", rp.zone_delay_ranking_job, ref.ZONE_DELAY_RANKING, True),
    ("driver_performance", rp.driver_performance_job, ref.DRIVER_PERFORMANCE, True),
    ("vehicle_workload", rp.vehicle_workload_job, ref.VEHICLE_WORKLOAD, True),
    ("failed_deliveries", rp.failed_deliveries_job, ref.FAILED_DELIVERIES, True),
    ("late_trend", rp.late_trend_job, ref.LATE_TREND, True),
    ("distance_bucket_performance", rp.distance_bucket_performance_job, ref.DISTANCE_BUCKET_PERFORMANCE, True),
    ("event_type_counts", rp.event_type_counts_job, ref.EVENT_TYPE_COUNTS, True),
    ("peak_delivery_hours", rp.peak_delivery_hours_job, ref.PEAK_DELIVERY_HOURS, True),
    ("duplicate_delivery_keys", rp.duplicate_delivery_keys_job, ref.DUPLICATE_DELIVERY_KEYS, True),
    ("zone_daily_late_trend", rp.zone_daily_late_trend_job, ref.ZONE_DAILY_LATE_TREND, False),
    ("driver_daily_scorecard", an.driver_daily_scorecard_job, ref.DRIVER_DAILY_SCORECARD, False),
    ("late_rate_moving_average", an.late_rate_moving_average_job, ref.LATE_RATE_MOVING_AVERAGE, False),
    ("location_hourly_throughput", an.location_hourly_throughput_job, ref.LOCATION_HOURLY_THROUGHPUT, False),
    ("pickup_wait_by_location", an.pickup_wait_by_location_job, ref.PICKUP_WAIT_BY_LOCATION, False),
    ("top_late_drivers_per_region", an.top_late_drivers_per_region_job, ref.TOP_LATE_DRIVERS_PER_REGION, False),
    ("route_pair_performance", an.route_pair_performance_job, ref.ROUTE_PAIR_PERFORMANCE, False),
    ("repeat_failure_deliveries", an.repeat_failure_deliveries_job, ref.REPEAT_FAILURE_DELIVERIES, False),
    ("weekly_summary", an.weekly_summary_job, ref.WEEKLY_SUMMARY, False),
    ("delivery_lifecycle", an.delivery_lifecycle_job, ref.DELIVERY_LIFECYCLE, False),
    ("stuck_deliveries", an.stuck_deliveries_job, ref.STUCK_DELIVERIES, True),
    ("event_sequence_violations", an.event_sequence_violations_job, ref.EVENT_SEQUENCE_VIOLATIONS, False),
    ("status_transition_counts", an.status_transition_counts_job, ref.STATUS_TRANSITION_COUNTS, False),
    ("event_gaps_per_delivery", an.event_gaps_per_delivery_job, ref.EVENT_GAPS_PER_DELIVERY, False),
    ("driver_route_chains", an.driver_route_chains_job, ref.DRIVER_ROUTE_CHAINS, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_root, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_root), ref.with_star_schema(sql), odd_root, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_at_small_scale(spark, small_root, name, job, sql, ordered):
    assert_same_rows(job(spark, small_root), ref.with_star_schema(sql), small_root, ordered=ordered)
