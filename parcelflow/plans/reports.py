"""Operational reports over the delivery fact, the event fact and the marts.

Every report is a function of model DataFrames; the ``*_job`` wrappers build
the models from a feed folder. Sorted reports put nulls last and end with the
row key, so their order is total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import minutes_between, pct, r2
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.plans.models import StarSchema, with_dropoff_zone
from parcelflow.schemas import BUCKET_ORDER


def daily_performance(daily_metrics: DataFrame) -> DataFrame:
    """Every column of the daily mart, ascending by day with the null day last."""
    return daily_metrics.orderBy(F.col("delivery_day").asc_nulls_last())


def zone_delay_ranking(delay_summary: DataFrame) -> DataFrame:
    """The zone mart, highest late rate first, then zone."""
    return delay_summary.orderBy(
        F.col("late_delivery_rate_pct").desc_nulls_last(), F.col("zone").asc_nulls_last()
    )


def driver_performance(fact: DataFrame, dim_driver_df: DataFrame) -> DataFrame:
    """Per known driver: counts, late rate and rounded averages; idle drivers absent."""
    drivers = broadcast_if_small(dim_driver_df.select("driver_id", "name", "region"), bound_from=dim_driver_df)
    joined = fact.join(drivers, "driver_id", "inner")
    out = joined.groupBy("driver_id", "name", "region").agg(
        F.count("delivery_id").alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered_deliveries"),
        F.count_if(F.col("delivery_status") == "FAILED").alias("failed_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
        F.avg("delivery_attempts").alias("_att"),
        F.avg("distance_km").alias("_dist"),
    )
    out = out.select(
        "driver_id", "name", "region", "total_deliveries", "delivered_deliveries",
        "failed_deliveries", "late_deliveries",
        pct("late_deliveries", "total_deliveries").alias("late_rate_pct"),
        r2("_att").alias("avg_attempts"),
        r2("_dist").alias("avg_distance_km"),
    )
    return out.orderBy(
        F.col("total_deliveries").desc_nulls_last(),
        F.col("late_rate_pct").desc_nulls_last(),
        F.col("driver_id").asc_nulls_last(),
    )


def vehicle_workload(fact: DataFrame, dim_vehicle_df: DataFrame) -> DataFrame:
    """Per known vehicle: volume, total and average distance, attempts and lateness."""
    vehicles = broadcast_if_small(
        dim_vehicle_df.select("vehicle_id", "vehicle_type", "capacity_kg"), bound_from=dim_vehicle_df
    )
    joined = fact.join(vehicles, "vehicle_id", "inner")
    out = joined.groupBy("vehicle_id", "vehicle_type", "capacity_kg").agg(
        F.count("delivery_id").alias("total_deliveries"),
        F.sum("distance_km").alias("_sum"),
        F.avg("distance_km").alias("_dist"),
        F.avg("delivery_attempts").alias("_att"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
    )
    out = out.select(
        "vehicle_id", "vehicle_type", "capacity_kg", "total_deliveries",
        r2("_sum").alias("total_distance_km"),
        r2("_dist").alias("avg_distance_km"),
        r2("_att").alias("avg_attempts"),
        "late_deliveries",
        pct("late_deliveries", "total_deliveries").alias("late_rate_pct"),
    )
    return out.orderBy(F.col("total_deliveries").desc_nulls_last(), F.col("vehicle_id").asc_nulls_last())


def failed_deliveries(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Failed deliveries with pickup and drop-off city and zone, worst first."""
    locs = broadcast_if_small(dim_location_df.select("location_id", "city", "zone"), bound_from=dim_location_df)
    failed = fact.filter(F.col("delivery_status") == "FAILED")
    p = locs.select(F.col("location_id").alias("_p"), F.col("city").alias("pickup_city"), F.col("zone").alias("pickup_zone"))
    d = locs.select(F.col("location_id").alias("_d"), F.col("city").alias("delivery_city"), F.col("zone").alias("delivery_zone"))
    j = failed.join(p, failed["pickup_location_id"] == p["_p"], "left")
    j = j.join(d, j["delivery_location_id"] == d["_d"], "left")
    out = j.select(
        "delivery_id", "driver_id", "vehicle_id", "pickup_city", "pickup_zone", "delivery_city",
        "delivery_zone", F.col("delivery_attempts").alias("attempts"), "distance_km", "delay_minutes",
        F.col("delivery_status").alias("status"),
    )
    return out.orderBy(
        F.col("attempts").desc_nulls_last(),
        F.col("delay_minutes").desc_nulls_last(),
        F.col("distance_km").desc_nulls_last(),
        F.col("delivery_id").asc_nulls_last(),
    )


def late_trend(daily_metrics: DataFrame) -> DataFrame:
    """Daily volume, late count, late rate and average delay; no smoothing."""
    return daily_metrics.select(
        "delivery_day", "total_deliveries", "late_deliveries", "late_delivery_rate_pct", "avg_delay_minutes"
    ).orderBy(F.col("delivery_day").asc_nulls_last())


def _rate_and_averages(df: DataFrame, keys: list[str]) -> DataFrame:
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.avg("delivery_duration_minutes").alias("_dur"),
        F.avg("delay_minutes").alias("_delay"),
        F.count_if(F.col("is_late")).alias("_late"),
    )
    return out.select(
        *keys, "total_deliveries",
        r2("_dur").alias("avg_duration_minutes"),
        r2("_delay").alias("avg_delay_minutes"),
        pct("_late", "total_deliveries").alias("late_rate_pct"),
    )


def distance_bucket_performance(fact: DataFrame) -> DataFrame:
    """Per distance bucket, nearest first; an unknown label sorts last."""
    out = _rate_and_averages(fact, ["distance_bucket"])
    order = F.lit(len(BUCKET_ORDER))
    for i, label in reversed(list(enumerate(BUCKET_ORDER))):
        order = F.when(F.col("distance_bucket") == label, F.lit(i)).otherwise(order)
    return out.orderBy(order, F.col("distance_bucket").asc_nulls_last())


def event_type_counts(fact_event: DataFrame) -> DataFrame:
    """Events per (event_type, status), most frequent first."""
    out = fact_event.groupBy("event_type", "status").agg(F.count(F.lit(1)).alias("event_count"))
    return out.orderBy(
        F.col("event_count").desc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
    )


def peak_delivery_hours(fact: DataFrame) -> DataFrame:
    """Per scheduled pickup hour (every hour present, not a top-k)."""
    out = _rate_and_averages(fact, ["delivery_hour"])
    return out.orderBy(F.col("delivery_hour").asc_nulls_last())


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values (NULL counted as one value) on more than one row, most repeated first."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count")).filter(F.col("row_count") > 1)
    return out.orderBy(F.col("row_count").desc_nulls_last(), F.col(key).asc_nulls_last())


# ---------------------------------------------------------------- jobs over a feed folder


def daily_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_performance(StarSchema.from_feeds(spark, root).logistics_daily_metrics)


def zone_delay_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return zone_delay_ranking(StarSchema.from_feeds(spark, root).delivery_delay_summary)


def driver_performance_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return driver_performance(w.fact_delivery, w.dim_driver)


def vehicle_workload_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return vehicle_workload(w.fact_delivery, w.dim_vehicle)


def failed_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return failed_deliveries(w.fact_delivery, w.dim_location)


def late_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return late_trend(StarSchema.from_feeds(spark, root).logistics_daily_metrics)


def distance_bucket_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_bucket_performance(StarSchema.from_feeds(spark, root).fact_delivery)


def event_type_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return event_type_counts(StarSchema.from_feeds(spark, root).fact_delivery_event)


def peak_delivery_hours_job(spark: SparkSession, root: str) -> DataFrame:
    return peak_delivery_hours(StarSchema.from_feeds(spark, root).fact_delivery)


def duplicate_delivery_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(StarSchema.from_feeds(spark, root).fact_delivery, "delivery_id")


def zone_daily_late_trend(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Late rate per drop-off zone and delivery day."""
    out = with_dropoff_zone(fact, dim_location_df).groupBy("zone", "delivery_day").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
    )
    return out.withColumn("late_rate_pct", pct("late_deliveries", "total_deliveries"))


def zone_daily_late_trend_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return zone_daily_late_trend(w.fact_delivery, w.dim_location)


def hub_daily_metrics(fact: DataFrame) -> DataFrame:
    """Volume, delivered and late rate per hub and day, to compare hubs without a location join.

    The hub is the fifth of the six parts of a delivery id; other ids have none.
    """
    parts = F.split("delivery_id", "-")
    out = fact.select(F.when(F.size(parts) == 6, parts[4]).alias("hub"), "delivery_day", "delivery_status", "is_late").groupBy("hub", "delivery_day").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
    )
    return out.select("*", pct("delivered_deliveries", "total_deliveries").alias("delivered_rate_pct"), pct("late_deliveries", "total_deliveries").alias("late_rate_pct"))


FINAL_STATUSES = ("DELIVERED", "FAILED", "RETURNED", "CANCELLED")


def event_history_coverage(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each day's staged deliveries whose events hold a pickup and a final status.

    Events are reduced to two flags per delivery before the join.
    """
    flags = events.groupBy("delivery_id").agg(
        F.max(F.col("status") == "PICKED_UP").alias("picked"), F.max(F.col("status").isin(*FINAL_STATUSES)).alias("final")
    )
    out = deliveries.select("delivery_id", "delivery_day").join(flags, "delivery_id", "left").groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("total_deliveries"), F.count_if("picked").alias("with_pickup"), F.count_if("final").alias("with_final"),
        F.count_if(F.col("picked") & F.col("final")).alias("covered_deliveries"),
    )
    return out.select("*", pct("covered_deliveries", "total_deliveries").alias("coverage_pct"))


def driver_shift_load(fact: DataFrame) -> DataFrame:
    """Deliveries and planned minutes per driver and day, against the busiest hour.

    Hours are summed up first, so a driver with a third of all deliveries is at most 24 rows a day.
    """
    planned = F.greatest(F.coalesce(minutes_between("scheduled_pickup_time", "scheduled_delivery_time"), F.lit(0.0)), F.lit(0.0))
    hours = fact.filter("driver_id is not null and delivery_day is not null").groupBy("driver_id", "delivery_day", "delivery_hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum(planned).alias("minutes"))
    busiest = F.max(F.struct("n", (-F.col("delivery_hour")).alias("earliest"), "minutes"))
    out = hours.groupBy("driver_id", "delivery_day").agg(F.sum("n").alias("total_deliveries"), F.sum("minutes").alias("planned_minutes"), busiest.alias("_b"))
    out = out.select(
        "driver_id", "delivery_day", "total_deliveries", "planned_minutes", (-F.col("_b.earliest")).cast("int").alias("busiest_hour"),
        F.col("_b.n").alias("busiest_hour_deliveries"), F.col("_b.minutes").alias("busiest_hour_planned_minutes"))
    return out.select("*", pct("busiest_hour_deliveries", "total_deliveries").alias("busiest_hour_share_pct"))


def hub_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return hub_daily_metrics(StarSchema.from_feeds(spark, root).fact_delivery)


def event_history_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    star = StarSchema.from_feeds(spark, root)
    return event_history_coverage(star.stg_deliveries, star.stg_delivery_events)


def driver_shift_load_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_shift_load(StarSchema.from_feeds(spark, root).fact_delivery)
