"""Marts and load reports that follow each batch instead of being rebuilt from all staged rows.

A day's figures are kept as sums and counts. A batch adds those of its deliveries
and takes off those of the versions they replace, so only touched days change.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import pct, r2
from parcelflow.plans import pipeline
from parcelflow.plans import transform as tr
from parcelflow.plans.models import StarSchema, stage_latest
from parcelflow.sources.tables import Warehouse, new_run_folder

#: Sums and counts that the daily figures are made of. Minutes are summed in whole seconds and
#: distances as decimals, so that taking a version off leaves nothing behind.
PARTS = {
    "total": "1",
    "delivered": "if(delivery_status = 'DELIVERED', 1, 0)",
    "failed": "if(delivery_status = 'FAILED', 1, 0)",
    "late": "if(is_late, 1, 0)",
    "duration_seconds": "cast(round(delivery_duration_minutes * 60) as long)",
    "durations": "if(delivery_duration_minutes is null, 0, 1)",
    "delay_seconds": "cast(round(delay_minutes * 60) as long)",
    "delays": "if(delay_minutes is null, 0, 1)",
    "attempts": "cast(delivery_attempts as long)",
    "attempted": "if(delivery_attempts is null, 0, 1)",
    "distance": "cast(distance_km as decimal(28, 10))",
    "distances": "if(distance_km is null, 0, 1)",
}


def daily_changes(processed: DataFrame) -> DataFrame:
    """(batch_date, delivery_day, parts) that each batch adds to the days it touches.

    ``processed`` has the processed deliveries of all batches, one row for each
    delivery and batch. To follow a single batch, give its rows and the staged
    versions of the same deliveries under an earlier date.
    """
    parts = [F.coalesce(F.expr(sql), F.lit(0)).alias(name) for name, sql in PARTS.items()]
    versions = processed.select("batch_date", "delivery_id", F.struct("delivery_day", *parts).alias("now"))
    before = F.lag("now").over(Window.partitionBy("delivery_id").orderBy("batch_date"))
    versions = versions.withColumn("before", before)
    added = versions.select("batch_date", "now.*")
    taken = versions.filter("before is not null").select("batch_date", "before.*").withColumns({name: -F.col(name) for name in PARTS})
    return added.unionByName(taken).groupBy("batch_date", "delivery_day").agg(*[F.sum(name).alias(name) for name in PARTS])


def merge_days(mart: DataFrame, changes: DataFrame) -> DataFrame:
    """The mart's parts (delivery_day, parts) after adding ``changes``; days without deliveries are left out."""
    names = ["delivery_day", *PARTS]
    both = mart.select(*names).unionByName(changes.select(*names))
    return both.groupBy("delivery_day").agg(*[F.sum(name).alias(name) for name in PARTS]).filter("total <> 0")


def daily_figures(parts: DataFrame, *keys: str) -> DataFrame:
    """The daily mart's columns from its parts."""
    mean = lambda total, count, unit=1: r2(F.col(total).cast("double") / unit / F.when(F.col(count) != 0, F.col(count)))
    return parts.select(
        *keys, "delivery_day", F.col("total").alias("total_deliveries"), F.col("delivered").alias("delivered_deliveries"),
        F.col("failed").alias("failed_deliveries"), F.col("late").alias("late_deliveries"), pct("late", "total").alias("late_delivery_rate_pct"),
        mean("duration_seconds", "durations", 60).alias("avg_delivery_duration_minutes"), mean("delay_seconds", "delays", 60).alias("avg_delay_minutes"),
        mean("attempts", "attempted").alias("avg_delivery_attempts"), mean("distance", "distances").alias("avg_distance_km"),
    )


def incremental_daily_metrics(processed: DataFrame) -> DataFrame:
    """The figures of every touched day right after each batch: how corrections restate past days."""
    so_far = Window.partitionBy("delivery_day").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    changes = daily_changes(processed)
    return daily_figures(changes.withColumns({name: F.sum(name).over(so_far) for name in PARTS}), "batch_date")


def incremental_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return incremental_daily_metrics(StarSchema.from_feeds(spark, root).processed_deliveries)


# ---------------------------------------------------------------- staging loads

#: Dataset as reported -> (staging table, key, its processed batches).
LOADS = {
    "dim_driver": ("stg_drivers", "driver_id", lambda star: tr.snapshot_drivers(star.feeds["driver_feed"])),
    "dim_vehicle": ("stg_vehicles", "vehicle_id", lambda star: tr.snapshot_vehicles(star.feeds["vehicle_feed"])),
    "dim_location": ("stg_locations", "location_id", lambda star: tr.snapshot_locations(star.feeds["location_feed"])),
    "fact_delivery": ("stg_deliveries", "delivery_id", lambda star: star.processed_deliveries),
    "fact_delivery_event": ("stg_delivery_events", "event_id", lambda star: star.processed_events),
}


def count_loads(batches: DataFrame, key: str) -> DataFrame:
    """(batch_date, loaded_rows, inserted_rows) of processed ``batches`` loaded in order by ``key``."""
    keys = batches.filter(F.col(key).isNotNull()).select("batch_date", key)
    first = keys.groupBy(key).agg(F.min("batch_date").alias("batch_date"))
    both = keys.select("batch_date", F.lit(0).alias("new")).unionByName(first.select("batch_date", F.lit(1).alias("new")))
    return both.groupBy("batch_date").agg(F.count_if(F.col("new") == 0).alias("loaded_rows"), F.sum("new").alias("inserted_rows"))


def load_all_batches(star: StarSchema, wh: Warehouse, datasets: Sequence[str] = tuple(LOADS)) -> DataFrame:
    """Load every batch of the chosen datasets into staging and report each batch and dataset.

    All datasets are tried. The report is published as the table
    ``staging_load_summary`` before a failure of any ends the run.
    """
    spark, folder = wh.spark, new_run_folder(wh.spark, "processed")

    def load(name: str) -> int:
        table, key, batches = LOADS[name]
        batches(star).write.parquet(f"{folder}/{name}")
        processed = spark.read.parquet(f"{folder}/{name}")
        wh.replace(table, stage_latest(processed, key))
        return wh.row_counts[table]

    try:
        outcomes, error = pipeline.load_each(load, datasets), None
    except pipeline.LoadError as failure:
        outcomes, error = failure.outcomes, failure
    dates = reduce(DataFrame.unionByName, [f.select("batch_date") for f in star.feeds.values()]).filter("batch_date is not null").distinct()
    parts = []
    for name in datasets:
        good = not isinstance(outcomes[name], Exception)
        loads = count_loads(spark.read.parquet(f"{folder}/{name}"), LOADS[name][1]) if good else spark.createDataFrame([], "batch_date date, loaded_rows long, inserted_rows long")
        parts.append(dates.join(loads, "batch_date", "left").fillna(0).select(
            "batch_date", F.lit(name).alias("dataset"), F.lit("success" if good else "failed").alias("status"), "loaded_rows", "inserted_rows"))
    so_far = Window.partitionBy("dataset").orderBy("batch_date").rowsBetween(Window.unboundedPreceding, 0)
    report = reduce(DataFrame.unionByName, parts).select(
        "batch_date", "dataset", "status", "loaded_rows", "inserted_rows", (F.col("loaded_rows") - F.col("inserted_rows")).alias("updated_rows"),
        F.sum("inserted_rows").over(so_far).alias("staged_rows"))
    wh.replace("staging_load_summary", report)
    if error:
        raise error
    return wh.table("staging_load_summary")


def staging_load_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return load_all_batches(StarSchema.from_feeds(spark, root), Warehouse(spark, new_run_folder(spark, "staging-load")))
