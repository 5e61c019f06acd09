"""The location network: route components and flow importance.

Locations are vertices; each delivery is an edge from its pickup to its
drop-off location. Both jobs iterate distributed DataFrames (see
``operators.graph``); nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.graph import connected_components, pagerank
from parcelflow.plans.models import StarSchema
from parcelflow.sources.tables import shared_work_root


def location_route_components(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Each location with the smallest location id of its connected route network."""
    ends = fact.filter(F.col("pickup_location_id").isNotNull() & F.col("delivery_location_id").isNotNull())
    edges = ends.select(F.col("pickup_location_id").alias("src"), F.col("delivery_location_id").alias("dst")).distinct()
    vertices = (
        dim_location_df.select(F.col("location_id").alias("id"))
        .unionByName(fact.select(F.col("pickup_location_id").alias("id")))
        .unionByName(fact.select(F.col("delivery_location_id").alias("id")))
        .filter(F.col("id").isNotNull())
        .distinct()
    )
    comp = connected_components(vertices, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("location_id"), F.col("component").alias("component_id"), "component_size"
    )


def location_rank(fact: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of locations over pickup -> drop-off flows weighted by deliveries."""
    edges = fact.filter(F.col("pickup_location_id").isNotNull() & F.col("delivery_location_id").isNotNull()).groupBy(
        F.col("pickup_location_id").alias("src"), F.col("delivery_location_id").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return pagerank(edges, damping=damping).select(F.col("id").alias("location_id"), "rank")


def location_route_components_job(spark: SparkSession, root: str) -> DataFrame:
    shared_work_root(spark)
    w = StarSchema.from_feeds(spark, root)
    return location_route_components(w.fact_delivery, w.dim_location)


def location_rank_job(spark: SparkSession, root: str) -> DataFrame:
    shared_work_root(spark)
    return location_rank(StarSchema.from_feeds(spark, root).fact_delivery)
