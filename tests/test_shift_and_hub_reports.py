"""Hub, event coverage and shift reports on hand-made facts."""

import datetime as dt

from parcelflow.plans import reports

DAY = dt.date(2026, 9, 1)


def test_hub_comes_from_the_delivery_id(spark):
    rows = [("DEL-2026-09-01-H1-1", DAY, "DELIVERED", True), ("DEL-2026-09-01-H1-2", DAY, "FAILED", None), ("odd", DAY, "DELIVERED", False)]
    got = reports.hub_daily_metrics(spark.createDataFrame(rows, "delivery_id string, delivery_day date, delivery_status string, is_late boolean")).collect()
    assert {tuple(r) for r in got} == {("H1", DAY, 2, 1, 1, 50.0, 50.0), (None, DAY, 1, 1, 0, 100.0, 0.0)}


def test_event_coverage_needs_pickup_and_final_status(spark):
    deliveries = spark.createDataFrame([("a", DAY), ("b", DAY), ("c", DAY), ("d", None)], "delivery_id string, delivery_day date")
    events = spark.createDataFrame([("a", "PICKED_UP"), ("a", "DELIVERED"), ("a", None), ("b", "CANCELLED")], "delivery_id string, status string")
    got = reports.event_history_coverage(deliveries, events).collect()
    assert {tuple(r) for r in got} == {(DAY, 3, 1, 2, 1, 33.33), (None, 1, 0, 0, 0, 0.0)}


def test_busiest_hour_of_a_shift(spark):
    at = lambda h, m=0: dt.datetime(2026, 9, 1, h, m)
    rows = [("d", DAY, 9, at(9), at(10)), ("d", DAY, 8, at(8), at(8, 30)), ("d", DAY, 8, at(8, 30), at(8)), ("d", DAY, 9, at(9), None), (None, DAY, 9, at(9), at(10))]
    df = spark.createDataFrame(rows, "driver_id string, delivery_day date, delivery_hour int, scheduled_pickup_time timestamp_ntz, scheduled_delivery_time timestamp_ntz")
    assert [tuple(r) for r in reports.driver_shift_load(df).collect()] == [("d", DAY, 4, 90.0, 8, 2, 30.0, 50.0)]
