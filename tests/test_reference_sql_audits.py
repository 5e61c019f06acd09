"""Data tests and per-batch audits equal their independent SQL statements in DuckDB."""

import pytest

from parcelflow.plans import audit, pipeline, quality
from parcelflow.plans import reference_sql as ref
from tests.oracle import assert_same_rows

CASES = [
    ("check_not_null_keys", quality.check_not_null_keys_job, ref.CHECK_NOT_NULL_KEYS),
    ("check_unique_keys", quality.check_unique_keys_job, ref.CHECK_UNIQUE_KEYS),
    ("check_accepted_status", quality.check_accepted_status_job, ref.CHECK_ACCEPTED_STATUS),
    ("check_relationships", quality.check_relationships_job, ref.CHECK_RELATIONSHIPS),
    ("check_non_negative_distance", quality.check_non_negative_distance_job, ref.CHECK_NON_NEGATIVE_DISTANCE),
    ("check_valid_attempts", quality.check_valid_attempts_job, ref.CHECK_VALID_ATTEMPTS),
    ("check_late_flag", quality.check_late_flag_job, ref.CHECK_LATE_FLAG),
    ("check_late_rate_range", quality.check_late_rate_range_job, ref.CHECK_LATE_RATE_RANGE),
    ("data_quality_suite", pipeline.data_quality_suite_tables_job, ref.DATA_QUALITY_SUITE),
    ("data_quality_suite_lazy", quality.data_quality_suite_job, ref.DATA_QUALITY_SUITE),
    ("batch_row_audit", audit.batch_row_audit_job, ref.BATCH_ROW_AUDIT),
    ("dropped_delivery_report", audit.dropped_delivery_report_job, ref.DROPPED_DELIVERY_REPORT),
    ("dropped_event_report", audit.dropped_event_report_job, ref.DROPPED_EVENT_REPORT),
    ("late_arriving_records", audit.late_arriving_records_job, ref.LATE_ARRIVING_RECORDS),
    ("delivery_corrections_history", audit.delivery_corrections_history_job, ref.DELIVERY_CORRECTIONS_HISTORY),
    ("driver_history", audit.driver_history_job, ref.DRIVER_HISTORY),
    ("snapshot_drift", audit.snapshot_drift_job, ref.SNAPSHOT_DRIFT),
    ("delivery_feed_profile", audit.delivery_feed_profile_job, ref.DELIVERY_FEED_PROFILE),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd_root, name, job, sql):
    assert_same_rows(job(spark, odd_root), ref.with_star_schema(sql), odd_root)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_at_small_scale(spark, small_root, name, job, sql):
    assert_same_rows(job(spark, small_root), ref.with_star_schema(sql), small_root)
