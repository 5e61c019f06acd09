"""Upsert, partition replacement, reruns and restarts of the daily pipeline."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelflow.plans import pipeline
from parcelflow.sources.tables import Warehouse, read_batch
from parcelflow.schemas import DELIVERY_SCHEMA
from tests import dirty_batch


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-wh-"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_upsert_semantics(spark, wh):
    wh.replace("t", spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    source = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    assert wh.upsert("t", source, ["k"]) == 2
    assert _rows(wh.table("t")) == [("a", 1), ("b", None), ("c", 3)]
    wh.upsert("t", source, ["k"])
    assert _rows(wh.table("t")) == [("a", 1), ("b", None), ("c", 3)]
    assert wh.upsert("t", spark.createDataFrame([], "k string, v int"), ["k"]) == 0
    assert _rows(wh.table("t")) == [("a", 1), ("b", None), ("c", 3)]


def test_upsert_rejects_bad_keys_before_writing(spark, wh):
    wh.replace("t", spark.createDataFrame([("a", 1)], "k string, v int"))
    for bad in ([("x", 1), ("x", 2)], [(None, 1)]):
        with pytest.raises(ValueError):
            wh.upsert("t", spark.createDataFrame(bad, "k string, v int"), ["k"])
        assert _rows(wh.table("t")) == [("a", 1)]


def test_rewriting_a_date_replaces_only_that_date(spark, wh):
    one = spark.createDataFrame([("D1",)], "delivery_id string")
    wh.write_batch("deliveries", "2026-09-01", one)
    wh.write_batch("deliveries", "2026-09-02", one)
    wh.write_batch("deliveries", "2026-09-01", spark.createDataFrame([], "delivery_id string"))
    first = wh.read_batch("deliveries", "2026-09-01", DELIVERY_SCHEMA)
    second = wh.read_batch("deliveries", "2026-09-02", DELIVERY_SCHEMA)
    assert first.count() == 0 and second.count() == 1
    assert second.columns == DELIVERY_SCHEMA.names and second.first().driver_id is None


def test_read_batch_matches_names_ignoring_case(spark, wh):
    raw = spark.createDataFrame([("D1", "x", 3)], "DELIVERY_ID string, Extra string, Delivery_Attempts int")
    folder = os.path.join(wh.root, "raw-batch")
    raw.write.parquet(folder)
    row = read_batch(spark, folder, DELIVERY_SCHEMA).first()
    assert (row.delivery_id, row.delivery_attempts, row.distance_km) == ("D1", 3, None)


def _three_days(spark):
    """The dirty batch on three days; day two re-sends D1 as a correction."""
    days = [dt.date(2026, 9, 19), dt.date(2026, 9, 20), dt.date(2026, 9, 21)]
    parts = []
    for i, d in enumerate(days):
        rows = [
            tuple(f"{v}-{i}" if j == 0 and v is not None and (i > 0 or v != "D1") else v for j, v in enumerate(r))
            for r in dirty_batch.DELIVERIES
        ]
        if i == 1:
            rows.append(("D1", "DRV1002", "VEH2002", "LOC3001", "LOC3002", "08:00", "08:05", "09:00", "10:15",
                         "DELIVERED", "2", "9.9"))
        parts.append(dirty_batch.feeds(spark, d, deliveries=rows))
    return {n: parts[0][n].unionByName(parts[1][n]).unionByName(parts[2][n]) for n in parts[0]}, days


def test_rerun_and_restart_leave_identical_tables(spark):
    feeds, days = _three_days(spark)
    clean = Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-clean-"))
    summary = pipeline.run_daily_batches(spark, feeds, clean, days)
    assert [s["staged_deliveries"] for s in summary] == [6, 12, 18]
    expected = _rows(clean.table("stg_deliveries"))
    d1 = clean.table("stg_deliveries").filter(F.col("delivery_id") == "D1").first()
    assert (d1.driver_id, d1.delivery_attempts, d1.delay_minutes) == ("DRV1002", 2, 75.0)

    pipeline.run_batch(spark, feeds, days[1], clean)
    pipeline.run_batch(spark, feeds, days[2], clean)
    assert _rows(clean.table("stg_deliveries")) == expected

    resumed = Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-resumed-"))

    def stop(day, step):
        if day == days[1] and step == "stage":
            raise pipeline.StopRequested(step)

    with pytest.raises(pipeline.StopRequested):
        pipeline.run_daily_batches(spark, feeds, resumed, days, stop_after=stop)
    pipeline.run_daily_batches(spark, feeds, resumed, days[1:])
    assert _rows(resumed.table("stg_deliveries")) == expected
    for name in ("fact_delivery", "logistics_daily_metrics", "stg_delivery_events"):
        assert _rows(resumed.table(name)) == _rows(clean.table(name))
    for d in days:
        a = resumed.read_batch("deliveries", d, DELIVERY_SCHEMA)
        b = clean.read_batch("deliveries", d, DELIVERY_SCHEMA)
        assert _rows(a) == _rows(b)


def test_validation_stops_a_date_with_an_empty_feed(spark):
    feeds = dirty_batch.feeds(spark)
    feeds["vehicle_feed"] = feeds["vehicle_feed"].limit(0)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-empty-"))
    with pytest.raises(pipeline.BatchValidationError):
        pipeline.run_batch(spark, feeds, dirty_batch.BATCH, wh)
    assert not wh.exists(Warehouse.batch_table("deliveries", dirty_batch.BATCH))


def test_a_date_with_an_empty_feed_does_not_stop_later_dates(spark):
    days = [dt.date(2026, 9, 19), dt.date(2026, 9, 20)]
    first, second = (dirty_batch.feeds(spark, d) for d in days)
    first["vehicle_feed"] = first["vehicle_feed"].limit(0)
    feeds = {name: first[name].unionByName(second[name]) for name in first}
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-skipped-"))
    skipped, loaded = pipeline.run_daily_batches(spark, feeds, wh, days)
    assert (skipped["processed_deliveries"], skipped["staged_deliveries"], skipped["failed_checks"]) == (0, 0, None)
    assert loaded["staged_deliveries"] == loaded["processed_deliveries"] > 0 and loaded["failed_checks"] == 3
