"""Approximate and sampled views of the facts and feeds.

Distinct counts use mergeable HLL sketches, quantiles use a mergeable quantile
summary, and location shares are counted exactly with map-side combining
(exact is cheaper than a sketch at the number of locations a network has).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.sketches import approx_distinct, approx_quantiles, bernoulli_keep
from parcelflow.plans.models import StarSchema, with_dropoff_zone
from parcelflow.sources.feeds import read_feeds


def approx_distinct_drivers_daily(fact: DataFrame) -> DataFrame:
    """Estimated distinct drivers active per delivery day (null day its own row)."""
    return fact.groupBy("delivery_day").agg(approx_distinct("driver_id").alias("approx_drivers"))


def approx_distinct_deliveries_per_location(event_feed: DataFrame) -> DataFrame:
    """Estimated distinct deliveries touching each location, over raw event rows."""
    rows = event_feed.filter(F.col("location_id").isNotNull() & F.col("delivery_id").isNotNull())
    return rows.groupBy("location_id").agg(approx_distinct("delivery_id").alias("approx_deliveries"))


def approx_delay_quantiles_by_zone(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile delay per drop-off zone, with exact counts."""
    rows = with_dropoff_zone(fact, dim_location_df).filter(F.col("delay_minutes").isNotNull())
    out = rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_delays"),
        approx_quantiles("delay_minutes", [0.5, 0.9, 0.99]).alias("_q"),
    )
    return out.select(
        "zone", "n_delays",
        F.col("_q")[0].alias("p50_delay"), F.col("_q")[1].alias("p90_delay"), F.col("_q")[2].alias("p99_delay"),
    )


def heavy_hitter_locations(event_feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all located event rows."""
    rows = event_feed.filter(F.col("location_id").isNotNull())
    counts = rows.groupBy("location_id").agg(F.count(F.lit(1)).alias("approx_events"))
    total = counts.agg(F.sum("approx_events").alias("_total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    share = F.lit(100.0) * F.col("approx_events") / F.col("_total")
    return joined.filter(F.col("approx_events") >= F.lit(min_share) * F.col("_total")).select(
        "location_id", "approx_events", share.alias("share_pct")
    )


def sample_by_zone(fact: DataFrame, dim_location_df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Independent Bernoulli sample of deliveries with their drop-off zone.

    Every zone is sampled at the same rate, so each stratum keeps its share.
    """
    rows = with_dropoff_zone(fact, dim_location_df)
    return rows.filter(bernoulli_keep("delivery_id", fraction, seed)).select("delivery_id", "zone")


def approx_distinct_drivers_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_drivers_daily(StarSchema.from_feeds(spark, root).fact_delivery)


def approx_distinct_deliveries_per_location_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_deliveries_per_location(read_feeds(spark, root)["event_feed"])


def approx_delay_quantiles_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return approx_delay_quantiles_by_zone(w.fact_delivery, w.dim_location)


def approx_heavy_hitter_locations_job(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_locations(read_feeds(spark, root)["event_feed"])


def sample_deliveries_by_zone_job(spark: SparkSession, root: str) -> DataFrame:
    w = StarSchema.from_feeds(spark, root)
    return sample_by_zone(w.fact_delivery, w.dim_location)
