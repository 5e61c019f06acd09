"""Driver, route, calendar and event-history analytics over the facts.

Per-delivery histories use windows partitioned by ``delivery_id`` (a handful
of events each). Per-driver route ordering partitions by driver and day.
Whole-table scalars (the latest event time) are one-row aggregates joined
back by broadcast on a constant key, never a cartesian product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import epoch_seconds, iso_week_year, minutes_between, pct, r2
from parcelflow.operators.joins import broadcast_if_small
from parcelflow.operators.sequences import previous_in_order
from parcelflow.plans.models import StarSchema
from parcelflow.plans.reports import driver_performance
from parcelflow.schemas import LATE_THRESHOLD_MINUTES, LIFECYCLE_RANK, TERMINAL_STATUSES


def _exact_minutes(start, end):
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(60_000_000.0)


def _hour_start(ts) -> F.Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


# ---------------------------------------------------------------- drivers and routes


def driver_daily_scorecard(fact: DataFrame) -> DataFrame:
    """Per driver and delivery day: volume, delivered, late, rate, delay, distance."""
    out = fact.filter(F.col("driver_id").isNotNull()).groupBy("driver_id", "delivery_day").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
        F.avg("delay_minutes").alias("_delay"),
        F.sum("distance_km").alias("_dist"),
    )
    return out.select(
        "driver_id", "delivery_day", "total_deliveries", "delivered_deliveries", "late_deliveries",
        pct("late_deliveries", "total_deliveries").alias("late_rate_pct"),
        r2("_delay").alias("avg_delay_minutes"),
        r2("_dist").alias("total_distance_km"),
    )


def top_late_drivers_per_region(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` drivers with most late deliveries per region (a top-k report).

    ``row_number() <= k`` lets Spark keep only k rows per region on the map
    side before the shuffle, so a region with millions of drivers stays cheap.
    """
    w = Window.partitionBy("region").orderBy(
        F.col("late_deliveries").desc_nulls_last(),
        F.col("late_rate_pct").desc_nulls_last(),
        F.col("driver_id").asc_nulls_last(),
    )
    ranked = performance.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(
        "region", F.col("rank").cast("int").alias("rank"), "driver_id", "late_deliveries",
        "total_deliveries", "late_rate_pct",
    )


def route_pair_performance(fact: DataFrame) -> DataFrame:
    """Per (pickup, drop-off) location pair: volume, late rate, delay and distance."""
    out = fact.groupBy("pickup_location_id", "delivery_location_id").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("is_late")).alias("_late"),
        F.avg("delay_minutes").alias("_delay"),
        F.avg("distance_km").alias("_dist"),
    )
    return out.select(
        "pickup_location_id", "delivery_location_id", "total_deliveries",
        pct("_late", "total_deliveries").alias("late_rate_pct"),
        r2("_delay").alias("avg_delay_minutes"),
        r2("_dist").alias("avg_distance_km"),
    )


def pickup_wait_by_location(fact: DataFrame) -> DataFrame:
    """Per pickup location: pickups, average and longest wait, late pickups."""
    rows = fact.filter(F.col("actual_pickup_time").isNotNull() & F.col("scheduled_pickup_time").isNotNull())
    rows = rows.withColumn("_wait", minutes_between("scheduled_pickup_time", "actual_pickup_time"))
    out = rows.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("n_pickups"),
        F.avg("_wait").alias("_avg"),
        F.max("_wait").alias("max_wait_minutes"),
        F.count_if(F.col("_wait") > LATE_THRESHOLD_MINUTES).alias("late_pickups"),
    )
    return out.select("pickup_location_id", "n_pickups", r2("_avg").alias("avg_wait_minutes"),
                      "max_wait_minutes", "late_pickups")


def repeat_failure_deliveries(fact: DataFrame) -> DataFrame:
    """Failed or returned deliveries after three or more attempts, with driver failure counts."""
    per_driver = (
        fact.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count_if(F.col("delivery_status") == "FAILED").alias("driver_failures"))
    )
    hits = fact.filter(
        F.col("delivery_status").isin("FAILED", "RETURNED") & (F.col("delivery_attempts") >= 3)
    ).select("delivery_id", "driver_id", "delivery_status", "delivery_attempts", "delivery_day")
    return hits.join(broadcast_if_small(per_driver), "driver_id", "left").select(
        "delivery_id", "driver_id", "delivery_status", "delivery_attempts", "delivery_day", "driver_failures"
    )


def weekly_summary(fact: DataFrame) -> DataFrame:
    """Per ISO week of scheduled pickup: volume, delivered, late rate and delay."""
    rows = fact.withColumn("iso_year", iso_week_year("delivery_day").cast("int"))
    out = rows.groupBy("iso_year", "delivery_week").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered_deliveries"),
        F.count_if(F.col("is_late")).alias("_late"),
        F.avg("delay_minutes").alias("_delay"),
    )
    return out.select(
        "iso_year", "delivery_week", "total_deliveries", "delivered_deliveries",
        pct("_late", "total_deliveries").alias("late_rate_pct"),
        r2("_delay").alias("avg_delay_minutes"),
    )


def late_rate_moving_average(fact: DataFrame, calendar: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day late rate for every calendar day.

    Daily counts (one row per day) are spread onto the ``days`` calendar days
    whose window contains them and summed there: an equi-join instead of a
    range join, and the data moved is days x 7 rows whatever the volume.
    """
    daily = fact.filter(F.col("delivery_day").isNotNull()).groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_late")).alias("late")
    )
    spread = daily.select(
        F.explode(F.sequence("delivery_day", F.date_add("delivery_day", days - 1))).alias("date_day"),
        "n", "late",
    ).groupBy("date_day").agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
    out = calendar.select("date_day").join(spread, "date_day", "left")
    return out.select(
        "date_day",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("deliveries_7d"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late_7d"),
        pct(F.coalesce("late", F.lit(0)), F.coalesce("n", F.lit(0))).alias("late_rate_7d_pct"),
    )


def driver_route_chains(fact: DataFrame, slot_minutes: int = 15) -> DataFrame:
    """Each driver's deliveries per day in scheduled order, flagging chained stops.

    The ordering is split into ``slot_minutes`` slots of the scheduled pickup,
    so the pool driver's busy day is spread over many tasks.
    """
    rows = fact.filter(F.col("driver_id").isNotNull() & F.col("scheduled_pickup_time").isNotNull())
    slot = F.floor(epoch_seconds("scheduled_pickup_time") / F.lit(60 * slot_minutes))
    seq = previous_in_order(
        rows, ["driver_id", "delivery_day"], ["scheduled_pickup_time", "delivery_id"], slot,
        ["delivery_location_id", "scheduled_delivery_time"],
    )
    later = F.col("position") > 1
    return seq.select(
        "driver_id", "delivery_day",
        F.col("position").cast("int").alias("stop_no"),
        "delivery_id",
        "prev_delivery_location_id",
        F.coalesce(later & (F.col("prev_delivery_location_id") == F.col("pickup_location_id")), F.lit(False)).alias("chained"),
        F.when(later, minutes_between("prev_scheduled_delivery_time", "scheduled_pickup_time")).alias("gap_minutes"),
    )


# ---------------------------------------------------------------- event histories


def _dated_events(fact_event: DataFrame) -> DataFrame:
    return fact_event.filter(F.col("delivery_id").isNotNull() & F.col("event_timestamp").isNotNull())


def delivery_lifecycle(fact_event: DataFrame) -> DataFrame:
    """Per delivery: event count, first and last event time, last status, elapsed minutes."""
    out = _dated_events(fact_event).groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.max_by("status", F.struct("event_timestamp", "event_id")).alias("last_status"),
    )
    return out.select(
        "delivery_id", "n_events", "first_event_at", "last_event_at", "last_status",
        _exact_minutes(F.col("first_event_at"), F.col("last_event_at")).alias("elapsed_minutes"),
    )


def stuck_deliveries(fact_event: DataFrame) -> DataFrame:
    """Deliveries whose latest status is not terminal, with minutes since that event."""
    life = delivery_lifecycle(fact_event).filter(
        F.col("last_status").isNotNull() & ~F.col("last_status").isin(*TERMINAL_STATUSES)
    )
    latest = fact_event.agg(F.max("event_timestamp").alias("_now")).withColumn("_one", F.lit(1))
    joined = life.withColumn("_one", F.lit(1)).join(F.broadcast(latest), "_one")
    out = joined.select(
        "delivery_id", "last_status", "last_event_at",
        _exact_minutes(F.col("last_event_at"), F.col("_now")).alias("stuck_minutes"),
    )
    return out.orderBy(F.col("stuck_minutes").desc_nulls_last(), F.col("delivery_id").asc_nulls_last())


def _status_rank() -> F.Column:
    expr = None
    for status, rank in LIFECYCLE_RANK.items():
        cond = F.col("status") == status
        expr = F.when(cond, rank) if expr is None else expr.when(cond, rank)
    return expr


def _status_changes(fact_event: DataFrame) -> DataFrame:
    return _dated_events(fact_event).filter(
        (F.col("event_type") == "STATUS_CHANGE") & F.col("status").isNotNull()
    )


def _in_time_order(events: DataFrame, carry: list[str]) -> DataFrame:
    """Events of each delivery in (event_timestamp, event_id) order with their predecessor's values."""
    hour = F.floor(epoch_seconds("event_timestamp") / F.lit(3600))
    return previous_in_order(events, ["delivery_id"], ["event_timestamp", "event_id"], hour, carry)


def event_sequence_violations(fact_event: DataFrame) -> DataFrame:
    """Status changes whose lifecycle rank is below that of the change just before."""
    ranked = _status_changes(fact_event).withColumn("lifecycle_rank", _status_rank()).filter(
        F.col("lifecycle_rank").isNotNull()
    )
    seq = _in_time_order(ranked, ["status", "lifecycle_rank"])
    return seq.filter(F.col("lifecycle_rank") < F.col("prev_lifecycle_rank")).select(
        "delivery_id", "event_id", "event_timestamp", "prev_status", "status"
    )


def status_transition_counts(fact_event: DataFrame) -> DataFrame:
    """Count of consecutive (previous status, status) pairs along each delivery."""
    seq = _in_time_order(_status_changes(fact_event), ["status"])
    pairs = seq.filter(F.col("position") > 1).select(
        F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")
    )
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions"))


def event_gaps_per_delivery(fact_event: DataFrame) -> DataFrame:
    """Per delivery: longest silence between events and events out of id order in time.

    Gaps follow time order (split into hourly slots); the out-of-order count
    follows event-id order within each delivery.
    """
    rows = _dated_events(fact_event)
    gaps = _in_time_order(rows, ["event_timestamp"]).select(
        "delivery_id", _exact_minutes(F.col("prev_event_timestamp"), F.col("event_timestamp")).alias("_gap")
    ).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_events"), F.max("_gap").alias("max_gap_minutes"))
    by_id = Window.partitionBy("delivery_id").orderBy("event_id", "event_timestamp")
    back = rows.select(
        "delivery_id", (F.col("event_timestamp") < F.lag("event_timestamp").over(by_id)).alias("_back")
    ).groupBy("delivery_id").agg(F.count_if(F.col("_back")).alias("n_backwards"))
    out = gaps.join(back, "delivery_id").filter(F.col("n_events") >= 2)
    return out.select("delivery_id", "n_events", "max_gap_minutes", "n_backwards")


def location_hourly_throughput(fact_event: DataFrame) -> DataFrame:
    """Events and distinct deliveries per location and clock hour."""
    rows = fact_event.filter(F.col("location_id").isNotNull() & F.col("event_timestamp").isNotNull())
    rows = rows.withColumn("hour_start", _hour_start(F.col("event_timestamp")))
    return rows.groupBy("location_id", "hour_start").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("delivery_id").alias("n_deliveries"),
    )


# ---------------------------------------------------------------- jobs over a feed folder


def driver_daily_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_daily_scorecard(StarSchema.from_feeds(spark, root).fact_delivery)


def top_late_drivers_per_region_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return top_late_drivers_per_region(driver_performance(w.fact_delivery, w.dim_driver))


def route_pair_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return route_pair_performance(StarSchema.from_feeds(spark, root).fact_delivery)


def pickup_wait_by_location_job(spark: SparkSession, root: str) -> DataFrame:
    return pickup_wait_by_location(StarSchema.from_feeds(spark, root).fact_delivery)


def repeat_failure_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_failure_deliveries(StarSchema.from_feeds(spark, root).fact_delivery)


def weekly_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_summary(StarSchema.from_feeds(spark, root).fact_delivery)


def late_rate_moving_average_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return late_rate_moving_average(w.fact_delivery, w.dim_date)


def driver_route_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_route_chains(StarSchema.from_feeds(spark, root).checkpointed("fact_delivery"))


def delivery_lifecycle_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_lifecycle(StarSchema.from_feeds(spark, root).fact_delivery_event)


def stuck_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    return stuck_deliveries(StarSchema.from_feeds(spark, root).fact_delivery_event)


def event_sequence_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return event_sequence_violations(StarSchema.from_feeds(spark, root).checkpointed("fact_delivery_event"))


def status_transition_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return status_transition_counts(StarSchema.from_feeds(spark, root).checkpointed("fact_delivery_event"))


def event_gaps_per_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return event_gaps_per_delivery(StarSchema.from_feeds(spark, root).checkpointed("fact_delivery_event"))


def location_hourly_throughput_job(spark: SparkSession, root: str) -> DataFrame:
    return location_hourly_throughput(StarSchema.from_feeds(spark, root).fact_delivery_event)
