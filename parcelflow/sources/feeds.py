"""Raw feed tables as the daily batch receives them.

Each feed is one Parquet dataset named after it under a root folder. Only the
columns a job names are read, so Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# What a task after a shuffle reads at most, if there are partitions enough: its sorts need a
# multiple of that in memory.
TASK_BYTES = "16m"

FEED_TABLES = ("delivery_feed", "event_feed", "driver_feed", "vehicle_feed", "location_feed")


def prepare_session(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC wall-clock and adaptive execution.

    A size of shuffle partitions that the session has set is kept.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, TASK_BYTES)
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five record feeds, keyed by table name."""
    prepare_session(spark)
    return {name: read_table(spark, root, name) for name in FEED_TABLES}
