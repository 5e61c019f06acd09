"""Staging tables, the star schema and the two marts.

Staging holds one row per key with the values of the latest batch that
carried it: loading batches in ascending order with an upsert in which a
matched key takes every new value (nulls included) and nothing is deleted.
Over a set of processed batches that is "latest batch wins per key", which is
computed here in one aggregate instead of a driver-side loop.

Models (in dependency order): five staging copies, dim_driver, dim_vehicle,
dim_location, dim_date, fact_delivery, fact_delivery_event,
logistics_daily_metrics and delivery_delay_summary.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions import pct, r2
from parcelflow.operators.dedupe import latest_per_key
from parcelflow.operators.joins import broadcast_if_small, declare_row_bound
from parcelflow.plans import transform as tr
from parcelflow.schemas import DELIVERY_COLUMNS, EVENT_COLUMNS
from parcelflow.sources.feeds import read_feeds
from parcelflow.sources.tables import new_run_folder

# ---------------------------------------------------------------- staging


def stage_latest(batches: DataFrame, key: str) -> DataFrame:
    """One row per non-null key with the values of its latest ``batch_date``."""
    latest = latest_per_key(batches.filter(F.col(key).isNotNull()), [key], "batch_date")
    return latest.drop("batch_date")


# ---------------------------------------------------------------- dimensions


def dim_driver(stg_drivers: DataFrame) -> DataFrame:
    return stg_drivers.select("driver_id", "name", "hire_date", "region")


def dim_vehicle(stg_vehicles: DataFrame) -> DataFrame:
    return stg_vehicles.select("vehicle_id", F.col("type").alias("vehicle_type"), "capacity_kg")


def dim_location(stg_locations: DataFrame) -> DataFrame:
    return stg_locations.select("location_id", "city", "zone", "latitude", "longitude")


def dim_date(stg_deliveries: DataFrame, max_days: int | None = 365) -> DataFrame:
    """Calendar from the first to the last staged delivery day, gaps included.

    At most ``max_days`` days from the first (``None`` lifts the cap). Only the
    two bounds reach one task; the calendar itself has at most ``max_days``
    rows per call.
    """
    bounds = stg_deliveries.agg(
        F.min("delivery_day").alias("lo"), F.max("delivery_day").alias("hi")
    ).filter(F.col("lo").isNotNull())
    hi = F.col("hi") if max_days is None else F.least("hi", F.date_add("lo", max_days - 1))
    days = bounds.select(F.explode(F.sequence("lo", hi)).alias("date_day"))
    dow = F.weekday("date_day") + 1
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        dow.cast("int").alias("day_of_week"),
        F.weekofyear("date_day").alias("week_of_year"),
        F.dayofyear("date_day").alias("day_of_year"),
        (dow <= 5).alias("is_weekday"),
    )


# ---------------------------------------------------------------- facts


def fact_delivery(
    stg_deliveries: DataFrame,
    dim_driver_df: DataFrame,
    dim_vehicle_df: DataFrame,
    dim_location_df: DataFrame,
) -> DataFrame:
    """Staged deliveries joined to the dimensions.

    ``driver_id`` and ``vehicle_id`` come from the dimension row (an unknown id
    becomes NULL); both location joins keep the delivery's ids but repeat the
    row once per matching dimension row. Dimensions are broadcast when their
    checked size allows, so hot keys (the pool driver, the central hub) never
    concentrate fact rows in one shuffle partition.
    """
    d = broadcast_if_small(dim_driver_df.select(F.col("driver_id").alias("_dim_driver_id")), bound_from=dim_driver_df)
    v = broadcast_if_small(dim_vehicle_df.select(F.col("vehicle_id").alias("_dim_vehicle_id")), bound_from=dim_vehicle_df)
    locs = broadcast_if_small(dim_location_df.select(F.col("location_id").alias("_loc")), bound_from=dim_location_df)
    f = stg_deliveries
    f = f.join(d, f["driver_id"] == d["_dim_driver_id"], "left")
    f = f.join(v, f["vehicle_id"] == v["_dim_vehicle_id"], "left")
    p = locs.select(F.col("_loc").alias("_pickup_loc"))
    f = f.join(p, f["pickup_location_id"] == p["_pickup_loc"], "left")
    q = locs.select(F.col("_loc").alias("_drop_loc"))
    f = f.join(q, f["delivery_location_id"] == q["_drop_loc"], "left")
    cols = [
        F.col("_dim_driver_id").alias("driver_id") if c == "driver_id"
        else F.col("_dim_vehicle_id").alias("vehicle_id") if c == "vehicle_id"
        else F.col(c)
        for c in DELIVERY_COLUMNS
    ]
    return f.select(*cols)


def fact_delivery_event(stg_events: DataFrame, fact: DataFrame) -> DataFrame:
    """Staged events, each repeated once per fact row of its delivery (kept if none)."""
    keys = fact.select(F.col("delivery_id").alias("_fact_delivery_id"))
    joined = stg_events.join(keys, stg_events["delivery_id"] == keys["_fact_delivery_id"], "left")
    return joined.select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- marts


def _delivery_aggs() -> dict[str, F.Column]:
    return {
        "total": F.count(F.lit(1)),
        "delivered": F.count_if(F.col("delivery_status") == "DELIVERED"),
        "failed": F.count_if(F.col("delivery_status") == "FAILED"),
        "late": F.count_if(F.col("is_late")),
    }


def logistics_daily_metrics(fact: DataFrame) -> DataFrame:
    """Per delivery day: volumes, late rate and rounded averages; null day its own row."""
    out = fact.groupBy("delivery_day").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "DELIVERED").alias("delivered_deliveries"),
        F.count_if(F.col("delivery_status") == "FAILED").alias("failed_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
        F.avg("delivery_duration_minutes").alias("_dur"),
        F.avg("delay_minutes").alias("_delay"),
        F.avg("delivery_attempts").alias("_att"),
        F.avg("distance_km").alias("_dist"),
    )
    return out.select(
        "delivery_day",
        "total_deliveries",
        "delivered_deliveries",
        "failed_deliveries",
        "late_deliveries",
        pct("late_deliveries", "total_deliveries").alias("late_delivery_rate_pct"),
        r2("_dur").alias("avg_delivery_duration_minutes"),
        r2("_delay").alias("avg_delay_minutes"),
        r2("_att").alias("avg_delivery_attempts"),
        r2("_dist").alias("avg_distance_km"),
    )


def with_dropoff_zone(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Fact rows left-joined to the drop-off location's zone (unknown -> NULL zone)."""
    loc = broadcast_if_small(
        dim_location_df.select(F.col("location_id").alias("_zone_loc"), F.col("zone")), bound_from=dim_location_df
    )
    joined = fact.join(loc, fact["delivery_location_id"] == loc["_zone_loc"], "left")
    return joined.drop("_zone_loc")


def delivery_delay_summary(fact: DataFrame, dim_location_df: DataFrame) -> DataFrame:
    """Per drop-off zone: volume, late count and rate, rounded averages."""
    out = with_dropoff_zone(fact, dim_location_df).groupBy("zone").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("is_late")).alias("late_deliveries"),
        F.avg("delay_minutes").alias("_delay"),
        F.avg("delivery_duration_minutes").alias("_dur"),
        F.avg("distance_km").alias("_dist"),
    )
    return out.select(
        "zone",
        "total_deliveries",
        "late_deliveries",
        pct("late_deliveries", "total_deliveries").alias("late_delivery_rate_pct"),
        r2("_delay").alias("avg_delay_minutes"),
        r2("_dur").alias("avg_delivery_duration_minutes"),
        r2("_dist").alias("avg_distance_km"),
    )


# ---------------------------------------------------------------- lazy warehouse


class StarSchema:
    """Every staged table, model and mart as lazy DataFrames over raw feeds.

    Nothing runs until a result is used; each attribute is the plan of that
    table. Build from raw feeds with :meth:`from_feeds`.
    """

    def __init__(
        self,
        feeds: dict[str, DataFrame] | None = None,
        staging: dict[str, DataFrame] | None = None,
    ):
        if feeds is None and staging is None:
            raise ValueError("give raw feeds or staging tables")
        self.feeds = feeds
        self.staging = staging or {}

    @classmethod
    def from_feeds(cls, spark: SparkSession, root: str) -> "StarSchema":
        return cls(read_feeds(spark, root))

    @cached_property
    def snapshot_sizes(self) -> dict[str, tuple[int, int, int]]:
        """Per dimension: raw rows, distinct ids, and bytes of text if each id keeps its longest row.

        One job over the snapshot feeds, or over the staged snapshots. The ids and
        bytes bound the dimension itself, however many batches repeat its rows.
        """
        tables = self.feeds if self.feeds is not None and not self.staging else self.staging
        parts = []
        for kind in ("driver", "vehicle", "location"):
            table = tables[f"{kind}_feed" if tables is self.feeds else f"stg_{kind}s"]
            text = F.octet_length(F.concat_ws("", *[F.col(n) for n, t in table.dtypes if t == "string"]))
            parts.append(table.select(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"), text.alias("size")))
        per_id = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("size"))
        found = {r[0]: tuple(r)[1:] for r in per_id.groupBy("kind").agg(F.sum("n"), F.count(F.lit(1)), F.sum("size")).collect()}
        return {kind: found.get(kind, (0, 0, 0)) for kind in ("driver", "vehicle", "location")}

    def _bounded(self, dimension: DataFrame, kind: str) -> DataFrame:
        return declare_row_bound(dimension, *self.snapshot_sizes[kind][1:])

    # processed batches
    @cached_property
    def processed_deliveries(self) -> DataFrame:
        f = self.feeds
        return tr.transform_deliveries(
            f["delivery_feed"], f["driver_feed"], f["vehicle_feed"], f["location_feed"],
            snapshot_rows=sum(rows for rows, *_ in self.snapshot_sizes.values()),
        )

    @cached_property
    def processed_events(self) -> DataFrame:
        return tr.transform_events(self.feeds["event_feed"], self.processed_deliveries)

    # staging
    @cached_property
    def stg_deliveries(self) -> DataFrame:
        if "stg_deliveries" in self.staging:
            return self.staging["stg_deliveries"]
        return stage_latest(self.processed_deliveries, "delivery_id")

    @cached_property
    def stg_delivery_events(self) -> DataFrame:
        if "stg_delivery_events" in self.staging:
            return self.staging["stg_delivery_events"]
        return stage_latest(self.processed_events, "event_id")

    @cached_property
    def stg_drivers(self) -> DataFrame:
        if "stg_drivers" in self.staging:
            return self.staging["stg_drivers"]
        return stage_latest(tr.snapshot_drivers(self.feeds["driver_feed"]), "driver_id")

    @cached_property
    def stg_vehicles(self) -> DataFrame:
        if "stg_vehicles" in self.staging:
            return self.staging["stg_vehicles"]
        return stage_latest(tr.snapshot_vehicles(self.feeds["vehicle_feed"]), "vehicle_id")

    @cached_property
    def stg_locations(self) -> DataFrame:
        if "stg_locations" in self.staging:
            return self.staging["stg_locations"]
        return stage_latest(tr.snapshot_locations(self.feeds["location_feed"]), "location_id")

    # dimensions
    @cached_property
    def dim_driver(self) -> DataFrame:
        return self._bounded(dim_driver(self.stg_drivers), "driver")

    @cached_property
    def dim_vehicle(self) -> DataFrame:
        return self._bounded(dim_vehicle(self.stg_vehicles), "vehicle")

    @cached_property
    def dim_location(self) -> DataFrame:
        return self._bounded(dim_location(self.stg_locations), "location")

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.stg_deliveries)

    # facts
    @cached_property
    def fact_delivery(self) -> DataFrame:
        return fact_delivery(self.stg_deliveries, self.dim_driver, self.dim_vehicle, self.dim_location)

    @cached_property
    def fact_delivery_event(self) -> DataFrame:
        return fact_delivery_event(self.stg_delivery_events, self.fact_delivery)

    # marts
    @cached_property
    def logistics_daily_metrics(self) -> DataFrame:
        return logistics_daily_metrics(self.fact_delivery)

    @cached_property
    def delivery_delay_summary(self) -> DataFrame:
        return delivery_delay_summary(self.fact_delivery, self.dim_location)

    def checkpointed(self, name: str) -> DataFrame:
        """A model written once as Parquet under the shared work folder and read back.

        For jobs that read a model in more than one branch of their plan, so
        the raw feeds are not typed and joined again for each branch.
        """
        cache = self.__dict__.setdefault("_checkpoints", {})
        if name not in cache:
            df = getattr(self, name)
            folder = new_run_folder(df.sparkSession, name)
            df.write.parquet(folder)
            cache[name] = df.sparkSession.read.parquet(folder)
        return cache[name]

    def models(self) -> dict[str, DataFrame]:
        """The thirteen models by name, in dependency order."""
        names = [
            "stg_deliveries", "stg_delivery_events", "stg_drivers", "stg_vehicles", "stg_locations",
            "dim_driver", "dim_vehicle", "dim_location", "dim_date",
            "fact_delivery", "fact_delivery_event",
            "logistics_daily_metrics", "delivery_delay_summary",
        ]
        return {n: getattr(self, n) for n in names}


# ---------------------------------------------------------------- jobs over a feed folder


def processed_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Processed deliveries of every batch, keyed by (batch_date, delivery_id)."""
    return StarSchema.from_feeds(spark, root).processed_deliveries


def processed_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Processed events of every batch, keyed by (batch_date, event_id)."""
    return StarSchema.from_feeds(spark, root).processed_events


def staged_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging deliveries after loading every batch in order."""
    return StarSchema.from_feeds(spark, root).stg_deliveries


def fact_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).fact_delivery


def fact_delivery_event_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).fact_delivery_event


def dim_driver_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).dim_driver


def dim_vehicle_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).dim_vehicle


def dim_location_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).dim_location


def dim_date_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).dim_date


def logistics_daily_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).logistics_daily_metrics


def delivery_delay_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return StarSchema.from_feeds(spark, root).delivery_delay_summary
