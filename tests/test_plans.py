"""Plan shape of the batch queries: no cartesian products and no Python UDFs."""

import contextlib
import io

import pytest

from parcelflow.plans import analytics, audit, estimates, models, quality, reports

JOBS = [
    models.processed_deliveries_job, models.processed_events_job, models.staged_deliveries_job,
    models.fact_delivery_job, models.fact_delivery_event_job, models.dim_date_job,
    models.logistics_daily_metrics_job, models.delivery_delay_summary_job,
    reports.driver_performance_job, reports.vehicle_workload_job, reports.failed_deliveries_job,
    reports.distance_bucket_performance_job, reports.event_type_counts_job, reports.zone_daily_late_trend_job,
    analytics.late_rate_moving_average_job, analytics.location_hourly_throughput_job,
    analytics.top_late_drivers_per_region_job, analytics.stuck_deliveries_job, analytics.event_gaps_per_delivery_job,
    analytics.driver_route_chains_job, analytics.repeat_failure_deliveries_job,
    audit.batch_row_audit_job, audit.dropped_event_report_job, audit.delivery_feed_profile_job,
    audit.snapshot_drift_job, audit.driver_history_job, quality.data_quality_suite_job,
    estimates.approx_delay_quantiles_by_zone_job, estimates.approx_heavy_hitter_locations_job,
    estimates.sample_deliveries_by_zone_job,
]
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cartesian_product_or_python(spark, small_root, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, small_root).explain("formatted")
    plan = out.getvalue()
    assert "Scan parquet" in plan
    for op in FORBIDDEN:
        assert op not in plan, f"{job.__name__} plans {op}"
