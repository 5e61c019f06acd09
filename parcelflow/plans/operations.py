"""Tables for daily operations: the dashboard cube, causes of lateness, disagreeing records, facts as of their day, loads against capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import pct, r2
from parcelflow.functions.metrics import minutes_between
from parcelflow.functions.parsing import parse_number
from parcelflow.operators.asof import join_as_of
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.plans import transform as tr
from parcelflow.plans.models import StarSchema, with_dropoff_zone
from parcelflow.schemas import TERMINAL_STATUSES
from parcelflow.sources.feeds import read_table
from parcelflow.sources.tables import Warehouse, new_run_folder

DASHBOARD_KEYS = ("delivery_day", "zone", "region", "vehicle_type")


def operations_dashboard(star: StarSchema) -> DataFrame:
    """Delivery figures for each combination of day, zone, region and vehicle type, with all subtotals.

    Rows are summed per combination and driver before they are multiplied by the 16
    subtotals, so the cube works on far fewer rows than there are deliveries.
    """
    drivers = broadcast_if_small(star.dim_driver.select("driver_id", "region"), bound_from=star.dim_driver)
    vehicles = broadcast_if_small(star.dim_vehicle.select("vehicle_id", "vehicle_type"), bound_from=star.dim_vehicle)
    fact = with_dropoff_zone(star.fact_delivery, star.dim_location).join(drivers, "driver_id", "left").join(vehicles, "vehicle_id", "left")
    count = lambda condition: F.count_if(condition)
    summed = fact.groupBy(*DASHBOARD_KEYS, "driver_id").agg(
        F.count("*").alias("total"), count(F.col("delivery_status") == "DELIVERED").alias("delivered"), count(F.col("delivery_status") == "FAILED").alias("failed"),
        count(F.col("is_late")).alias("late"), F.sum(F.round(F.col("delay_minutes") * 60).cast("long")).alias("seconds"), F.count("delay_minutes").alias("delays"),
    )
    out = summed.cube(*DASHBOARD_KEYS).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DASHBOARD_KEYS]).alias("grouped_by"),
        *[F.sum(c).alias(c) for c in ("total", "delivered", "failed", "late", "seconds", "delays")], F.count_distinct("driver_id").alias("active_drivers"),
    ).filter("total > 0")
    return out.select(
        "grouped_by", *DASHBOARD_KEYS, F.col("total").alias("total_deliveries"), F.col("delivered").alias("delivered_deliveries"),
        F.col("failed").alias("failed_deliveries"), F.col("late").alias("late_deliveries"), pct("late", "total").alias("late_delivery_rate_pct"),
        r2(F.col("seconds") / 60 / F.when(F.col("delays") != 0, F.col("delays"))).alias("avg_delay_minutes"), "active_drivers",
    )


def late_delivery_causes(fact: DataFrame) -> DataFrame:
    """Each late delivery's delay as lateness of the pickup and time lost after it."""
    slip = minutes_between("scheduled_pickup_time", "actual_pickup_time")
    seconds = lambda c: F.round(F.col(c) * 60)
    late = fact.filter("is_late").select("delivery_id", "driver_id", "pickup_location_id", "delay_minutes", slip.alias("pickup_slip_minutes"))
    late = late.withColumn("transit_overrun_minutes", (seconds("delay_minutes") - seconds("pickup_slip_minutes")) / 60)
    pickup, transit = seconds("pickup_slip_minutes"), seconds("transit_overrun_minutes")
    return late.withColumn("cause", F.when(pickup.isNull(), "unknown").when(pickup > transit, "pickup").when(pickup < transit, "transit").otherwise("both"))


def reconcile_delivery_status(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Staged deliveries whose status disagrees with the latest final status among their events."""
    when = F.struct(F.col("event_timestamp").isNotNull(), "event_timestamp", "event_id")
    final = events.filter(F.col("status").isin(TERMINAL_STATUSES)).groupBy("delivery_id").agg(F.max_by(F.struct("status", "event_timestamp"), when).alias("last"))
    both = deliveries.select("delivery_id", "delivery_day", "delivery_status").join(final, "delivery_id", "left")
    recorded = F.coalesce(F.col("delivery_status").isin(TERMINAL_STATUSES), F.lit(False))
    mismatch = (
        F.when(recorded & F.col("last").isNull(), "no_final_event").when(~recorded & F.col("last").isNotNull(), "record_behind")
        .when(recorded & (F.col("delivery_status") != F.col("last.status")), "conflict")
    )
    return both.select("delivery_id", "delivery_day", "delivery_status", F.col("last.status").alias("event_status"), F.col("last.event_timestamp").alias("event_at"), mismatch.alias("mismatch")).filter("mismatch is not null")


def fact_delivery_as_of(deliveries: DataFrame, drivers: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Staged deliveries with attributes from the latest snapshots on or before their day.

    The snapshots hold one typed row for each batch and id.
    """
    out = deliveries.select("delivery_id", "delivery_day", "driver_id", "vehicle_id", "pickup_location_id", "delivery_location_id", "delivery_status", "is_late")
    out = join_as_of(out, drivers.withColumnRenamed("region", "driver_region"), "driver_id", "delivery_day", "batch_date", ["driver_region"])
    out = join_as_of(out, vehicles.withColumnRenamed("type", "vehicle_type"), "vehicle_id", "delivery_day", "batch_date", ["vehicle_type", "capacity_kg"])
    for side in ("pickup", "delivery"):
        zones = locations.select("batch_date", F.col("location_id").alias(f"{side}_location_id"), F.col("zone").alias(f"{side}_zone"))
        out = join_as_of(out, zones, f"{side}_location_id", "delivery_day", "batch_date", [f"{side}_zone"])
    return out.select("delivery_id", "delivery_day", "driver_id", "driver_region", "vehicle_id", "vehicle_type", "capacity_kg", "pickup_zone", "delivery_zone", "delivery_status", "is_late")


def parcel_weights(weight_feed: DataFrame) -> DataFrame:
    """(delivery_id, weight_kg): the heaviest known weight in the latest batch that has the delivery.

    Unreadable and negative weights are unknown; a delivery with no other has NULL.
    """
    weight = parse_number("weight_kg")
    rows = weight_feed.filter("delivery_id is not null").select("delivery_id", "batch_date", F.when(weight >= 0, weight).alias("weight_kg"))
    return rows.groupBy("delivery_id").agg(F.max(F.struct("batch_date", "weight_kg")).alias("last")).select("delivery_id", "last.weight_kg")


def peak_on_board(deliveries: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and peak_weight_kg: the greatest weight on board at one time.

    ``deliveries(*keys, weight_kg, scheduled_pickup_time, scheduled_delivery_time)``
    are on board from pickup up to, not including, delivery. Changes of the load are
    summed within each hour first and carried on from hour to hour, so a pool
    vehicle's day is spread over many tasks.
    """
    aboard = deliveries.filter("weight_kg > 0 and scheduled_delivery_time > scheduled_pickup_time")
    change = lambda time, weight: F.struct(F.col(time).alias("at"), weight.alias("change"))
    changes = aboard.select(*keys, F.inline(F.array(change("scheduled_pickup_time", F.col("weight_kg")), change("scheduled_delivery_time", -F.col("weight_kg")))))
    hour = F.date_trunc("hour", "at").alias("hour")
    moments = changes.groupBy(*keys, hour, "at").agg(F.sum("change").alias("change"))
    load = F.sum("change").over(Window.partitionBy(*keys, "hour").orderBy("at"))
    hours = moments.withColumn("load", load).groupBy(*keys, "hour").agg(F.max("load").alias("most"), F.sum("change").alias("change"))
    before = F.sum("change").over(Window.partitionBy(*keys).orderBy("hour")) - F.col("change")
    return hours.withColumn("load", before + F.col("most")).groupBy(*keys).agg(F.max("load").alias("peak_weight_kg"))


def vehicle_capacity_utilisation(fact: DataFrame, vehicles: DataFrame, weight_feed: DataFrame) -> DataFrame:
    """Per vehicle and day, the heaviest planned load on board at one time against the vehicle's capacity."""
    keys = ["vehicle_id", "delivery_day"]
    rows = fact.select("delivery_id", *keys, "scheduled_pickup_time", "scheduled_delivery_time").dropna(subset=keys)
    rows = rows.join(parcel_weights(weight_feed), "delivery_id", "left")
    totals = rows.groupBy(*keys).agg(
        F.count("*").alias("total_deliveries"), F.count_if(F.col("weight_kg").isNull()).alias("unweighed_deliveries"),
        F.coalesce(F.sum("weight_kg"), F.lit(0.0)).alias("total_weight_kg"),
    )
    capacity = broadcast_if_small(vehicles.select("vehicle_id", "capacity_kg"), bound_from=vehicles)
    out = totals.join(peak_on_board(rows, keys), keys, "left").fillna(0.0, ["peak_weight_kg"]).join(capacity, "vehicle_id", "left")
    share = 100 * F.col("peak_weight_kg") / F.when(F.col("capacity_kg") != 0, F.col("capacity_kg"))
    return out.select(*keys, "capacity_kg", "total_deliveries", "unweighed_deliveries", "total_weight_kg", "peak_weight_kg", share.alias("utilisation_pct"))


def operations_dashboard_job(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard as a table, replaced in full."""
    wh = Warehouse(spark, new_run_folder(spark, "dashboard"))
    wh.replace("operations_dashboard", operations_dashboard(StarSchema.from_feeds(spark, root)))
    return wh.table("operations_dashboard")


def late_delivery_causes_job(spark: SparkSession, root: str) -> DataFrame:
    return late_delivery_causes(StarSchema.from_feeds(spark, root).fact_delivery)


def reconcile_delivery_status_job(spark: SparkSession, root: str) -> DataFrame:
    star = StarSchema.from_feeds(spark, root)
    return reconcile_delivery_status(star.stg_deliveries, star.stg_delivery_events)


def fact_delivery_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    star = StarSchema.from_feeds(spark, root)
    feeds = star.feeds
    return fact_delivery_as_of(
        star.checkpointed("stg_deliveries"), tr.snapshot_drivers(feeds["driver_feed"]), tr.snapshot_vehicles(feeds["vehicle_feed"]), tr.snapshot_locations(feeds["location_feed"]))


def vehicle_capacity_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    star = StarSchema.from_feeds(spark, root)
    return vehicle_capacity_utilisation(star.checkpointed("fact_delivery"), star.dim_vehicle, read_table(spark, root, "parcel_weight_feed"))
