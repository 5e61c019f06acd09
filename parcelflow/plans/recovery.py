"""Second chance for records that a day's transform rejected because something they refer to had not arrived.

A delivery is rejected when its driver, vehicle or a location is missing from
that day's snapshots, and its events with it. Once later batches are staged,
the missing rows may be known. The records that are valid by then are upserted
into the staging tables; processed batches stay as they were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.joins import broadcast_if_small
from parcelflow.plans import transform as tr
from parcelflow.plans.models import StarSchema
from parcelflow.plans.pipeline import stage_all_batches
from parcelflow.schemas import DELIVERY_COLUMNS, EVENT_COLUMNS
from parcelflow.sources.feeds import read_feeds
from parcelflow.sources.tables import Warehouse, new_run_folder

_REFERENCES = {
    "driver_id": ("stg_drivers", "driver_id"),
    "vehicle_id": ("stg_vehicles", "vehicle_id"),
    "pickup_location_id": ("stg_locations", "location_id"),
    "delivery_location_id": ("stg_locations", "location_id"),
}


def latest_if_rejected(versions: DataFrame, key: str) -> DataFrame:
    """The latest version of each record whose latest version was rejected, and whether an earlier one was ``staged``.

    ``versions`` has one row per batch and key, with a boolean ``rejected``. One
    aggregate with map-side combining answers it, however many versions a key has.
    """
    row = F.struct(*[c for c in versions.columns if c != key])
    latest = versions.groupBy(key).agg(F.max_by(row, "batch_date").alias("v"), F.bool_or(~F.col("rejected")).alias("staged"))
    return latest.filter("v.rejected").select(key, "v.*", "staged").drop("rejected")


def recoverable_deliveries(feeds: dict[str, DataFrame], staging: dict[str, DataFrame]) -> DataFrame:
    """Rejected deliveries whose four references are all staged by now, typed and enriched as for staging."""
    keys = tr.snapshot_keys(feeds["driver_feed"], feeds["vehicle_feed"], feeds["location_feed"])
    flagged = tr.flag_missing_references(tr.deduped_deliveries(feeds["delivery_feed"]), keys)
    flags = [c for c in flagged.columns if c.endswith("_missing")]
    out = latest_if_rejected(flagged.withColumn("rejected", F.greatest(*flags)).drop(*flags), "delivery_id")
    for column, (table, key) in _REFERENCES.items():
        known = broadcast_if_small(staging[table].select(F.col(key).alias(column)), bound_from=staging[table])
        out = out.join(known, column, "left_semi")
    return tr.enrich_deliveries(out).select("batch_date", "staged", *DELIVERY_COLUMNS)


def recoverable_events(feeds: dict[str, DataFrame], processed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Events rejected for want of their delivery, which is now among ``deliveries``.

    ``processed`` has the deliveries of every processed batch.
    """
    there = processed.select("batch_date", "delivery_id", F.lit(True).alias("there"))
    versions = tr.deduped_events(feeds["event_feed"]).join(there, ["batch_date", "delivery_id"], "left")
    rejected = latest_if_rejected(versions.withColumn("rejected", F.col("there").isNull()).drop("there"), "event_id")
    return rejected.join(deliveries.select("delivery_id"), "delivery_id", "left_semi").select("batch_date", "staged", *EVENT_COLUMNS)


def recover_rejected_records(feeds: dict[str, DataFrame], processed: DataFrame, wh: Warehouse) -> DataFrame:
    """Stage what can be recovered; returns (entity, record_id, delivery_id, batch_date, action) of each record.

    ``action`` is ``update`` if an earlier version had been staged. Recovered rows
    are written before staging changes, and the report is read from them. Running
    it again stages the same rows again and changes nothing.
    """
    staging = {name: wh.table(name) for name in ("stg_deliveries", "stg_drivers", "stg_vehicles", "stg_locations")}

    def written(name: str, rows: DataFrame) -> DataFrame:
        folder = f"{wh.root}/recovered/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        return wh.spark.read.schema(rows.schema).parquet(folder)

    deliveries = written("deliveries", recoverable_deliveries(feeds, staging))
    known = staging["stg_deliveries"].select("delivery_id").unionByName(deliveries.select("delivery_id"))
    events = written("events", recoverable_events(feeds, processed, known))
    wh.upsert("stg_deliveries", deliveries, ["delivery_id"])
    wh.upsert("stg_delivery_events", events, ["event_id"])

    action = F.when(F.col("staged"), "update").otherwise("insert").alias("action")
    report = lambda rows, entity, key: rows.select(F.lit(entity).alias("entity"), F.col(key).alias("record_id"), "delivery_id", "batch_date", action)
    return report(deliveries, "delivery", "delivery_id").unionByName(report(events, "event", "event_id"))


def recover_rejected_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Stage every batch of the feeds, then recover what had been rejected."""
    star = StarSchema(read_feeds(spark, root))
    wh = stage_all_batches(Warehouse(spark, new_run_folder(spark, "recovery")), star)
    return recover_rejected_records(star.feeds, star.processed_deliveries, wh)
