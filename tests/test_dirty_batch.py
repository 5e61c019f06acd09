"""The hand-worked dirty batch: exact facts, marts, events and quality failures."""

import datetime as dt

import pytest

from parcelflow.plans import audit, reports
from parcelflow.plans.models import StarSchema
from parcelflow.plans.quality import data_quality_suite
from tests import dirty_batch

DAY = dt.date(2026, 9, 19)


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema(dirty_batch.feeds(spark))


def test_fact_delivery_rows(star):
    rows = {
        r.delivery_id: (r.delivery_duration_minutes, r.delay_minutes, r.is_late, r.distance_bucket,
                        r.delivery_hour, r.delivery_day, r.delivery_week, r.delivery_status)
        for r in star.fact_delivery.collect()
    }
    assert rows == {
        "D1": (70.0, 15.0, False, "0-10km", 8, DAY, 38, "DELIVERED"),
        "D2": (75.5, 15.5, True, "10-25km", 8, DAY, 38, "DELIVERED"),
        "D3": (60.0, -5.0, False, "25-50km", 9, DAY, 38, "DELIVERED"),
        "D4": (None, None, False, "50km+", 10, DAY, 38, "FAILED"),
        "D5": (None, None, False, "50km+", 10, DAY, 38, "CANCELLED"),
        "D6": (120.0, 60.0, True, "0-10km", None, None, None, "LOST"),
    }


def test_daily_mart(star):
    got = [tuple(r) for r in reports.daily_performance(star.logistics_daily_metrics).collect()]
    assert got == [
        (DAY, 5, 3, 1, 1, 20.0, 68.5, 8.5, 1.6, 23.73),
        (None, 1, 0, 0, 1, 100.0, 120.0, 60.0, 0.0, -1.0),
    ]


def test_zone_mart(star):
    got = [tuple(r) for r in reports.zone_delay_ranking(star.delivery_delay_summary).collect()]
    assert got == [("Zone-B", 4, 2, 50.0, 30.17, 88.5, 6.3), ("Zone-A", 2, 0, 0.0, -5.0, 60.0, 37.5)]


def test_events_survive_only_with_their_delivery(star):
    assert sorted(r.event_id for r in star.processed_events.collect()) == ["E1", "E2", "E3"]


def test_reference_filter_drops_four(spark):
    feeds = dirty_batch.feeds(spark)
    counts = {r.metric: r.row_count for r in audit.batch_row_audit(feeds).collect()}
    assert counts["deduped_deliveries"] == 10
    assert counts["dropped_by_references"] == 4
    assert counts["processed_deliveries"] == 6
    assert counts["raw_events"] == 7
    assert counts["processed_events"] == 3
    dropped = {r.delivery_id: (r.driver_missing, r.vehicle_missing, r.pickup_missing, r.dropoff_missing)
               for r in audit.dropped_delivery_report(feeds).collect()}
    assert dropped == {
        "D7": (True, False, False, False),
        "D8": (False, True, False, False),
        "D9": (False, False, True, False),
        "D10": (False, False, False, True),
    }


def test_dropped_event_reasons(spark):
    got = {(r.event_id, r.reason) for r in audit.dropped_event_report(dirty_batch.feeds(spark)).collect()}
    assert got == {("E4", "unknown_delivery"), ("E5", "null_delivery_id"), (None, "null_event_id")}


def test_idle_driver_absent_and_only_failed_listed(star):
    drivers = {r.driver_id for r in reports.driver_performance(star.fact_delivery, star.dim_driver).collect()}
    assert drivers == {"DRV1001", "DRV1002"}
    failed = [r.delivery_id for r in reports.failed_deliveries(star.fact_delivery, star.dim_location).collect()]
    assert failed == ["D4"]


def test_quality_suite_fails_exactly_three_checks(star):
    report = {r.test_name: r.failures for r in data_quality_suite(star.models()).collect()}
    assert len(report) == 34
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        "accepted_values_stg_deliveries_delivery_status": 1,
        "fact_delivery_non_negative_distance": 1,
        "fact_delivery_valid_attempts": 1,
    }
