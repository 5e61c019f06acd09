"""Rejected records are staged once what they refer to is known. All rows are made up for the tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from parcelflow.plans import operations, recovery
from parcelflow.plans.models import StarSchema
from parcelflow.plans.pipeline import stage_all_batches
from parcelflow.sources.tables import Warehouse
from tests import dirty_batch


def test_recovered_records_reach_staging_once(spark):
    first = dirty_batch.feeds(spark)
    day = dirty_batch.BATCH + dt.timedelta(days=1)
    # A day later the missing driver is known; D1 comes again with a vehicle that never is.
    second = dirty_batch.feeds(spark, day, deliveries=[
        ("D1", "DRV1001", "VEH9999", "LOC3001", "LOC3002", "08:00", "08:05", "09:00", "09:15", "DELIVERED", "1", "9.9")], events=[("E2", "D9", "08:05", "LOC3001")])
    known = second["driver_feed"].limit(1).withColumn("driver_id", F.lit("DRV9999"))
    second["driver_feed"] = second["driver_feed"].unionByName(known)
    feeds = {name: first[name].unionByName(second[name]) for name in first}
    star = StarSchema(feeds)
    wh = stage_all_batches(Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-recovery-")), star)
    before = {r.delivery_id for r in wh.table("stg_deliveries").collect()}
    for _ in range(2):
        report = recovery.recover_rejected_records(feeds, star.processed_deliveries, wh)
        assert sorted(map(tuple, report.collect())) == [("delivery", "D7", "D7", dirty_batch.BATCH, "insert"), ("event", "E4", "D7", dirty_batch.BATCH, "insert")]
        staged = {r.delivery_id: r for r in wh.table("stg_deliveries").collect()}
        assert set(staged) == before | {"D7"} and staged["D7"].delay_minutes == 0.0
        assert wh.table("stg_delivery_events").filter("event_id = 'E4'").count() == 1


def test_peak_load_counts_what_is_on_board_together(spark):
    # Made-up loads: a handover at 10:00, two together over an hour's end, one without a delivery time.
    rows = [("V1", 5.0, "08:30", "10:00"), ("V1", 7.0, "10:00", "12:15"), ("V1", 2.0, "11:50", "12:05"), ("V1", 90.0, "09:00", None), ("V1", 90.0, "09:00", "09:00"), ("V2", None, "08:00", "09:00")]
    loads = spark.createDataFrame(rows, "vehicle_id string, weight_kg double, a string, b string")
    time = lambda c: F.concat(F.lit("2026-09-19 "), F.col(c)).cast("timestamp_ntz")
    loads = loads.withColumns({"scheduled_pickup_time": time("a"), "scheduled_delivery_time": time("b")})
    assert [tuple(r) for r in operations.peak_on_board(loads, ["vehicle_id"]).collect()] == [("V1", 9.0)]


def test_latest_batch_decides_a_weight(spark):
    days = [dt.date(2026, 9, 19), dt.date(2026, 9, 20)]
    rows = [(days[0], "D1", "50"), (days[1], "D1", " 7.5 "), (days[1], "D1", "3"), (days[0], "D2", "4"), (days[1], "D2", "-1"), (days[0], None, "9"), (days[0], "D3", "5 kg")]
    weights = operations.parcel_weights(spark.createDataFrame(rows, "batch_date date, delivery_id string, weight_kg string"))
    assert {r.delivery_id: r.weight_kg for r in weights.collect()} == {"D1": 7.5, "D2": None, "D3": None}
