"""Per-batch audits of what the cleansing steps kept, dropped and changed.

All of them work across every batch date in one plan, grouped by
``batch_date``; none loops over dates on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.functions import (
    parse_distance,
    parse_int_truncated,
    parse_iso_timestamp,
)
from parcelflow.operators.dedupe import keep_first_per_key
from parcelflow.plans import transform as tr
from parcelflow.schemas import DELIVERY_FIELDS, DELIVERY_TIME_FIELDS
from parcelflow.sources.feeds import read_feeds

AUDIT_METRICS = [
    "raw_drivers",
    "raw_vehicles",
    "raw_locations",
    "raw_deliveries",
    "raw_events",
    "deduped_deliveries",
    "dropped_by_references",
    "processed_deliveries",
    "deduped_events",
    "dropped_orphan_events",
    "processed_events",
]


def _counts(df: DataFrame, metric: str) -> DataFrame:
    return df.groupBy("batch_date").agg(F.count(F.lit(1)).alias("row_count")).withColumn("metric", F.lit(metric))


def batch_row_audit(feeds: dict[str, DataFrame]) -> DataFrame:
    """Exact row counts per (batch_date, metric); a metric with no rows shows 0."""
    deduped = tr.deduped_deliveries(feeds["delivery_feed"])
    processed = tr.transform_deliveries(
        feeds["delivery_feed"], feeds["driver_feed"], feeds["vehicle_feed"], feeds["location_feed"]
    )
    deduped_ev = tr.deduped_events(feeds["event_feed"])
    processed_ev = tr.transform_events(feeds["event_feed"], processed)
    counted = [
        _counts(feeds["driver_feed"], "raw_drivers"),
        _counts(feeds["vehicle_feed"], "raw_vehicles"),
        _counts(feeds["location_feed"], "raw_locations"),
        _counts(feeds["delivery_feed"], "raw_deliveries"),
        _counts(feeds["event_feed"], "raw_events"),
        _counts(deduped, "deduped_deliveries"),
        _counts(processed, "processed_deliveries"),
        _counts(deduped_ev, "deduped_events"),
        _counts(processed_ev, "processed_events"),
    ]
    counts = reduce(DataFrame.unionByName, counted)
    dates = reduce(
        DataFrame.unionByName, [feeds[t].select("batch_date") for t in feeds]
    ).distinct()
    grid = dates.select("batch_date", F.explode(F.array(*[F.lit(m) for m in AUDIT_METRICS])).alias("metric"))
    filled = grid.join(counts, ["batch_date", "metric"], "left").fillna(0, ["row_count"])
    wide = filled.groupBy("batch_date").pivot("metric", AUDIT_METRICS).agg(F.first("row_count"))
    wide = wide.withColumns({
        "dropped_by_references": F.col("deduped_deliveries") - F.col("processed_deliveries"),
        "dropped_orphan_events": F.col("deduped_events") - F.col("processed_events"),
    })
    stacked = wide.select(
        "batch_date",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("row_count")) for m in AUDIT_METRICS])
        ).alias("m"),
    )
    return stacked.select("batch_date", "m.metric", "m.row_count")


def dropped_delivery_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Deduplicated deliveries removed by the reference filter, one flag per reference."""
    keys = tr.snapshot_keys(feeds["driver_feed"], feeds["vehicle_feed"], feeds["location_feed"])
    flagged = tr.flag_missing_references(tr.deduped_deliveries(feeds["delivery_feed"]), keys)
    flags = ["driver_missing", "vehicle_missing", "pickup_missing", "dropoff_missing"]
    return flagged.filter(reduce(lambda a, b: a | b, [F.col(f) for f in flags])).select(
        "batch_date", "delivery_id", *flags
    )


def dropped_event_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Raw events that do not reach the processed events, with the first reason.

    Reasons: a null event id (one row per raw row), a null delivery id, a
    delivery processed only in an earlier batch, or an unknown delivery.
    """
    typed = tr.type_events(feeds["event_feed"])
    null_ids = typed.filter(F.col("event_id").isNull()).select(
        "batch_date", "event_id", "delivery_id", F.lit("null_event_id").alias("reason")
    )
    survivors = tr.event_survivors(typed)
    null_delivery = survivors.filter(F.col("delivery_id").isNull()).select(
        "batch_date", "event_id", "delivery_id", F.lit("null_delivery_id").alias("reason")
    )
    processed = tr.transform_deliveries(
        feeds["delivery_feed"], feeds["driver_feed"], feeds["vehicle_feed"], feeds["location_feed"]
    ).select("batch_date", "delivery_id")
    candidates = survivors.filter(F.col("delivery_id").isNotNull())
    orphans = candidates.join(processed, ["batch_date", "delivery_id"], "left_anti")
    first_seen = processed.groupBy("delivery_id").agg(F.min("batch_date").alias("_first_batch"))
    orphans = orphans.join(first_seen, "delivery_id", "left")
    reason = F.when(F.col("_first_batch") < F.col("batch_date"), "earlier_batch").otherwise("unknown_delivery")
    orphan_rows = orphans.select("batch_date", "event_id", "delivery_id", reason.alias("reason"))
    return null_ids.unionByName(null_delivery).unionByName(orphan_rows)


def _unparseable(column: str, value: F.Column) -> F.Column:
    if column in DELIVERY_TIME_FIELDS:
        return parse_iso_timestamp(value).isNull()
    if column == "delivery_attempts":
        return parse_int_truncated(value).isNull()
    if column == "distance_km":
        return parse_distance(value).isNull()
    return F.lit(False)


def delivery_feed_profile(delivery_feed: DataFrame) -> DataFrame:
    """Per (batch_date, column): rows, nulls, empties, exact distinct values, unparseable text.

    The feed is unpivoted to (batch_date, column, value) and counted per value
    first, so each distinct value is typed once and the exact distinct count
    comes from a plain second aggregation rather than 12 distinct aggregates.
    """
    long = delivery_feed.select(
        "batch_date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in DELIVERY_FIELDS])
        ).alias("kv"),
    ).select("batch_date", "kv.column_name", "kv.value")
    per_value = long.groupBy("batch_date", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    empty = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "") == ""
    unparseable = reduce(
        lambda acc, c: acc.when(F.col("column_name") == c, _unparseable(c, F.col("value"))),
        DELIVERY_FIELDS[1:],
        F.when(F.col("column_name") == DELIVERY_FIELDS[0], _unparseable(DELIVERY_FIELDS[0], F.col("value"))),
    ).otherwise(F.lit(False))
    flagged = per_value.select(
        "batch_date", "column_name", "cnt", "value",
        F.col("value").isNull().alias("_null"),
        (F.col("value").isNotNull() & empty).alias("_empty"),
        (F.col("value").isNotNull() & ~empty & unparseable).alias("_bad"),
    )
    return flagged.groupBy("batch_date", "column_name").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("_empty"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_empty"),
        F.count("value").cast("bigint").alias("n_distinct"),
        F.coalesce(F.sum(F.when(F.col("_bad"), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_unparseable"),
    )


def late_arriving_records(delivery_feed: DataFrame, event_feed: DataFrame) -> DataFrame:
    """Raw records counted by how many days after their own day their batch came."""
    parts = [
        delivery_feed.select(F.lit("deliveries").alias("feed"), "batch_date",
                             F.to_date(parse_iso_timestamp("scheduled_pickup_time")).alias("own_day")),
        event_feed.select(F.lit("events").alias("feed"), "batch_date",
                          F.to_date(parse_iso_timestamp("event_timestamp")).alias("own_day")),
    ]
    rows = parts[0].unionByName(parts[1]).filter(F.col("own_day").isNotNull())
    rows = rows.withColumn("lag_days", F.datediff("batch_date", "own_day").cast("int")).filter(F.col("lag_days") > 0)
    return rows.groupBy("feed", "batch_date", "lag_days").agg(F.count(F.lit(1)).alias("n_records"))


def delivery_corrections_history(processed_deliveries: DataFrame) -> DataFrame:
    """Every batch version of deliveries processed in two or more batches."""
    w = Window.partitionBy("delivery_id").orderBy("batch_date")
    span = Window.partitionBy("delivery_id")

    def prev(c: str) -> F.Column:
        return F.lag(c).over(w)

    rows = processed_deliveries.select(
        "delivery_id", "batch_date", "delivery_status", "delivery_attempts", "actual_delivery_time",
        F.row_number().over(w).cast("int").alias("version"),
        F.count(F.lit(1)).over(span).alias("_n"),
        prev("delivery_status").alias("prev_status"),
        prev("delivery_attempts").alias("_prev_attempts"),
        prev("actual_delivery_time").alias("_prev_actual"),
    )
    changed = F.when(F.col("version") == 1, F.lit(False)).otherwise(
        ~F.col("delivery_status").eqNullSafe(F.col("prev_status"))
        | ~F.col("delivery_attempts").eqNullSafe(F.col("_prev_attempts"))
        | ~F.col("actual_delivery_time").eqNullSafe(F.col("_prev_actual"))
    )
    return rows.filter(F.col("_n") >= 2).select(
        "delivery_id", "batch_date", "version", "delivery_status", "prev_status", "delivery_attempts",
        changed.alias("changed"),
    )


def driver_history(driver_feed: DataFrame) -> DataFrame:
    """Validity-dated versions of each driver's attributes from the daily snapshots.

    A version lasts while consecutive appearances keep the same name, hire date
    text and region; a day without the driver does not end it, a change does.
    """
    daily = keep_first_per_key(
        driver_feed.select("batch_date", "driver_id", "name", "hire_date", "region").filter(
            F.col("driver_id").isNotNull()
        ),
        ["batch_date", "driver_id"],
        ["name", "hire_date", "region"],
    )
    w = Window.partitionBy("driver_id").orderBy("batch_date")
    same = (
        F.lag("name").over(w).eqNullSafe(F.col("name"))
        & F.lag("hire_date").over(w).eqNullSafe(F.col("hire_date"))
        & F.lag("region").over(w).eqNullSafe(F.col("region"))
    )
    starts = daily.withColumn("_new", F.when(F.row_number().over(w) == 1, True).otherwise(~same))
    versions = starts.filter("_new").select("driver_id", "name", "hire_date", "region",
                                            F.col("batch_date").alias("valid_from"))
    vw = Window.partitionBy("driver_id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(vw)
    return versions.select(
        "driver_id", "name", "hire_date", "region", "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def snapshot_drift(feeds: dict[str, DataFrame]) -> DataFrame:
    """Ids added, dropped and changed in each snapshot against the previous batch.

    Each batch's rows are paired with the previous batch's rows of the same
    feed by re-keying the previous rows to the following batch date; one
    grouped pass then classifies every id, with no join of the snapshots.
    """
    snapshots = {
        "drivers": (tr.snapshot_drivers(feeds["driver_feed"]), "driver_id"),
        "vehicles": (tr.snapshot_vehicles(feeds["vehicle_feed"]), "vehicle_id"),
        "locations": (tr.snapshot_locations(feeds["location_feed"]), "location_id"),
    }
    parts = []
    for dim, (snap, key) in snapshots.items():
        vals = [c for c in snap.columns if c not in ("batch_date", key)]
        rows = snap.select("batch_date", F.col(key).alias("id"), F.struct(*vals).alias("vals"))
        dates = snap.select("batch_date").distinct()
        # The feed's batch dates, one row each: small whatever the volume.
        nxt = dates.select(
            "batch_date", F.lead("batch_date").over(Window.orderBy("batch_date")).alias("next_batch")
        )
        compared = nxt.filter(F.col("next_batch").isNotNull()).select(F.col("next_batch").alias("batch_date"))
        shifted = rows.join(F.broadcast(nxt), "batch_date").filter(F.col("next_batch").isNotNull())
        cur = rows.select("batch_date", "id", F.col("vals").alias("cur"), F.lit(None).alias("prev"))
        prev = shifted.select(F.col("next_batch").alias("batch_date"), "id", F.lit(None).alias("cur"),
                              F.col("vals").alias("prev"))
        both = cur.unionByName(prev, allowMissingColumns=True)
        per_id = both.groupBy("batch_date", "id").agg(
            F.count("cur").alias("has_cur"), F.count("prev").alias("has_prev"),
            F.first("cur", ignorenulls=True).alias("cur"), F.first("prev", ignorenulls=True).alias("prev"),
        )
        per_batch = per_id.groupBy("batch_date").agg(
            F.count_if((F.col("has_cur") > 0) & (F.col("has_prev") == 0)).alias("added"),
            F.count_if((F.col("has_cur") == 0) & (F.col("has_prev") > 0)).alias("dropped"),
            F.count_if((F.col("has_cur") > 0) & (F.col("has_prev") > 0) & ~F.col("cur").eqNullSafe(F.col("prev"))).alias("changed"),
        )
        per_batch = per_batch.join(F.broadcast(compared), "batch_date")
        parts.append(per_batch.select(F.lit(dim).alias("dimension"), "batch_date", "added", "dropped", "changed"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- jobs over a feed folder


def batch_row_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_row_audit(read_feeds(spark, root))


def dropped_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return dropped_delivery_report(read_feeds(spark, root))


def dropped_event_report_job(spark: SparkSession, root: str) -> DataFrame:
    return dropped_event_report(read_feeds(spark, root))


def delivery_feed_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_feed_profile(read_feeds(spark, root)["delivery_feed"])


def late_arriving_records_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = read_feeds(spark, root)
    return late_arriving_records(feeds["delivery_feed"], feeds["event_feed"])


def delivery_corrections_history_job(spark: SparkSession, root: str) -> DataFrame:
    feeds = read_feeds(spark, root)
    processed = tr.transform_deliveries(
        feeds["delivery_feed"], feeds["driver_feed"], feeds["vehicle_feed"], feeds["location_feed"]
    )
    return delivery_corrections_history(processed)


def driver_history_job(spark: SparkSession, root: str) -> DataFrame:
    return driver_history(read_feeds(spark, root)["driver_feed"])


def snapshot_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_drift(read_feeds(spark, root))
