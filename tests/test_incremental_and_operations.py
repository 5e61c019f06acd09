"""Marts that follow each batch, load reports and operations tables against independent SQL."""

import tempfile

import pytest
from pyspark.sql import functions as F

from parcelflow.operators.asof import join_as_of
from parcelflow.plans import incremental, operations, pipeline, recovery
from parcelflow.plans import reference_sql as ref
from parcelflow.plans.models import StarSchema, logistics_daily_metrics, stage_latest
from parcelflow.sources.tables import Warehouse
from tests.oracle import assert_same_rows

CASES = [
    ("incremental_daily_metrics", incremental.incremental_daily_metrics_job, ref.INCREMENTAL_DAILY_METRICS),
    ("staging_load_summary", incremental.staging_load_summary_job, ref.STAGING_LOAD_SUMMARY),
    ("operations_dashboard", operations.operations_dashboard_job, ref.OPERATIONS_DASHBOARD),
    ("late_delivery_causes", operations.late_delivery_causes_job, ref.LATE_DELIVERY_CAUSES),
    ("reconcile_delivery_status", operations.reconcile_delivery_status_job, ref.RECONCILE_DELIVERY_STATUS),
    ("fact_delivery_as_of", operations.fact_delivery_as_of_job, ref.FACT_DELIVERY_AS_OF),
    ("vehicle_capacity_utilisation", operations.vehicle_capacity_utilisation_job, ref.VEHICLE_CAPACITY_UTILISATION),
    ("recover_rejected_records", recovery.recover_rejected_records_job, ref.RECOVER_REJECTED_RECORDS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, odd_root, small_root, name, job, sql):
    for root in (odd_root, small_root):
        assert_same_rows(job(spark, root), ref.with_star_schema(sql), root)


def test_merging_batches_one_by_one_equals_a_rebuild(spark, small_root):
    """Each batch is given with the staged versions it replaces, and again as a rerun."""
    processed = StarSchema.from_feeds(spark, small_root).checkpointed("processed_deliveries")
    days = [r[0] for r in processed.select("batch_date").distinct().orderBy("batch_date").collect()]
    cut = days[len(days) // 2]
    early, late = processed.filter(F.col("batch_date") <= cut), processed.filter(F.col("batch_date") > cut)
    staged = stage_latest(early, "delivery_id")
    mart = incremental.daily_changes(early)
    mart = incremental.merge_days(mart.limit(0), mart)

    for day in days[len(days) // 2 + 1 :][:2]:
        batch = late.filter(F.col("batch_date") == day)
        old = staged.join(batch, "delivery_id", "left_semi").withColumn("batch_date", F.lit(cut))
        changes = incremental.daily_changes(batch.unionByName(old)).filter(F.col("batch_date") == day)
        again = incremental.daily_changes(batch.unionByName(batch.withColumn("batch_date", F.date_add("batch_date", 1)))).filter(F.col("batch_date") > day)
        mart = incremental.merge_days(incremental.merge_days(mart, changes), again)
        staged = stage_latest(processed.filter(F.col("batch_date") <= day), "delivery_id")
    found = sorted(map(str, incremental.daily_figures(mart).collect()))
    assert found == sorted(map(str, logistics_daily_metrics(staged).collect()))


def test_a_failing_dataset_does_not_stop_the_others(spark, small_root, monkeypatch):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="parcelflow-wh-"))
    monkeypatch.setitem(incremental.LOADS, "dim_vehicle", ("stg_vehicles", "vehicle_id", lambda star: star.feeds["driver_feed"].select("nothing")))
    with pytest.raises(pipeline.LoadError, match="dim_vehicle"):
        incremental.load_all_batches(StarSchema.from_feeds(spark, small_root), wh, ["dim_driver", "dim_vehicle"])
    status = {r[0]: r[1] for r in wh.table("staging_load_summary").select("dataset", "status").distinct().collect()}
    assert status == {"dim_driver": "success", "dim_vehicle": "failed"}
    assert wh.table("stg_drivers").count() > 0


def test_as_of_takes_the_latest_version_with_its_nulls(spark):
    versions = spark.createDataFrame([("a", 1, "x"), ("a", 3, None), ("a", 5, "z"), ("b", 4, "y")], "k string, since int, v string")
    rows = spark.createDataFrame([("a", 0), ("a", 1), ("a", 2), ("a", 4), ("a", 9), ("b", 3), ("c", 3), (None, 3), ("a", None)], "k string, day int")
    found = join_as_of(rows, versions, "k", "day", "since", ["v"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("a", 0, None), ("a", 1, "x"), ("a", 2, "x"), ("a", 4, None), ("a", 9, "z"), ("b", 3, None), ("c", 3, None), (None, 3, None), ("a", None, None)], key=str)
