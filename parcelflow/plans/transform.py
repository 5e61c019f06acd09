"""Cleansing, typing and enrichment of one or many batches of raw feeds.

Every function works on all batch dates at once, keyed by ``batch_date``, so
the same plan serves a single day (filter the feed first) and a full backfill
(no driver-side loop over dates).

Order of steps for deliveries: type the text, keep one row per
(batch_date, delivery_id), drop null ids, keep rows whose driver, vehicle and
both locations exist in the same batch's snapshots, then derive measures.
Events: type, keep one row per (batch_date, event_id), drop null ids, keep
events whose delivery survived the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions import (
    calendar_parts,
    distance_bucket,
    is_late,
    minutes_between,
    normalize_status,
    parse_capacity,
    parse_distance,
    parse_int_truncated,
    parse_iso_date,
    parse_iso_timestamp,
)
from parcelflow.operators.dedupe import keep_first_per_key
from parcelflow.operators.joins import broadcast_if_small, declare_row_bound
from parcelflow.schemas import (
    DELIVERY_COLUMNS,
    DELIVERY_FIELDS,
    DELIVERY_TIME_FIELDS,
    EVENT_COLUMNS,
    LOCATION_FIELDS,
)

# ---------------------------------------------------------------- typing


def type_deliveries(delivery_feed: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Raw delivery text -> typed record columns, keeping the ``keep`` columns first."""
    typed = {c: parse_iso_timestamp(c) for c in DELIVERY_TIME_FIELDS}
    typed["delivery_status"] = normalize_status("delivery_status")
    typed["delivery_attempts"] = parse_int_truncated("delivery_attempts")
    typed["distance_km"] = parse_distance("distance_km")
    return delivery_feed.select(
        *keep,
        *[typed.get(c, F.col(c)).alias(c) for c in DELIVERY_FIELDS],
    )


def type_events(event_feed: DataFrame, keep: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """Raw event text -> typed event columns, keeping the ``keep`` columns first."""
    return event_feed.select(
        *keep,
        "event_id",
        "delivery_id",
        parse_iso_timestamp("event_timestamp").alias("event_timestamp"),
        "event_type",
        "location_id",
        normalize_status("status").alias("status"),
    )


def type_drivers(driver_feed: DataFrame) -> DataFrame:
    """Driver snapshot rows typed as staged: ``hire_date`` only from YYYY-MM-DD."""
    return driver_feed.select(
        "batch_date", "driver_id", "name", parse_iso_date("hire_date").alias("hire_date"), "region"
    )


def type_vehicles(vehicle_feed: DataFrame) -> DataFrame:
    """Vehicle snapshot rows typed as staged: whole-kilogram capacity or NULL."""
    return vehicle_feed.select(
        "batch_date",
        "vehicle_id",
        "type",
        parse_capacity("capacity_kg").alias("capacity_kg"),
    )


def type_locations(location_feed: DataFrame) -> DataFrame:
    """Location snapshot rows; every field is already typed as sent."""
    return location_feed.select("batch_date", *LOCATION_FIELDS)


# ---------------------------------------------------------------- dedupe


def dedupe_deliveries(typed: DataFrame) -> DataFrame:
    """One row per (batch_date, delivery_id), first by the typed record columns.

    Null ids are removed first: their survivor would be dropped anyway, and
    removing them keeps a flood of null ids from forming one hot group.
    """
    order = [c for c in DELIVERY_FIELDS if c != "delivery_id"]
    return keep_first_per_key(
        typed.filter(F.col("delivery_id").isNotNull()), ["batch_date", "delivery_id"], order
    )


def dedupe_events(typed: DataFrame) -> DataFrame:
    """One row per (batch_date, event_id), then rows with a null delivery id dropped.

    The survivor is chosen before the delivery-id filter, so an event whose
    first row has a delivery id wins over a copy without one (nulls last).
    """
    return event_survivors(typed).filter(F.col("delivery_id").isNotNull())


def event_survivors(typed: DataFrame) -> DataFrame:
    """One row per (batch_date, non-null event_id), before the delivery-id filter."""
    order = ["delivery_id", "event_timestamp", "event_type", "location_id", "status"]
    return keep_first_per_key(
        typed.filter(F.col("event_id").isNotNull()), ["batch_date", "event_id"], order
    )


def dedupe_snapshot(typed: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per (batch_date, id) of a snapshot feed, null ids dropped."""
    return keep_first_per_key(typed.filter(F.col(key).isNotNull()), ["batch_date", key], order)


# ---------------------------------------------------------------- references


def snapshot_keys(
    driver_feed: DataFrame, vehicle_feed: DataFrame, location_feed: DataFrame
) -> DataFrame:
    """Distinct (batch_date, kind, id) of every id present in a day's snapshots."""
    parts = [
        driver_feed.select("batch_date", F.lit("driver").alias("kind"), F.col("driver_id").alias("id")),
        vehicle_feed.select("batch_date", F.lit("vehicle").alias("kind"), F.col("vehicle_id").alias("id")),
        location_feed.select("batch_date", F.lit("location").alias("kind"), F.col("location_id").alias("id")),
    ]
    keys = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return keys.filter(F.col("id").isNotNull()).distinct()


_REFERENCE_CHECKS = [
    ("driver_missing", "driver_id", "driver"),
    ("vehicle_missing", "vehicle_id", "vehicle"),
    ("pickup_missing", "pickup_location_id", "location"),
    ("dropoff_missing", "delivery_location_id", "location"),
]


def flag_missing_references(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Add one boolean per reference: true when the id is null or not in that batch.

    The key table is broadcast when its size allows; the pool driver and the
    central hub then cost nothing extra, since no delivery row is shuffled.
    """
    keys = broadcast_if_small(keys)
    out = deliveries
    for flag, col, kind in _REFERENCE_CHECKS:
        k = keys.filter(F.col("kind") == kind).select(
            F.col("batch_date").alias(f"_{flag}_b"), F.col("id").alias(f"_{flag}_id"), F.lit(True).alias(f"_{flag}_hit")
        )
        out = out.join(
            k,
            (out["batch_date"] == k[f"_{flag}_b"]) & (out[col] == k[f"_{flag}_id"]),
            "left",
        ).withColumn(flag, F.col(f"_{flag}_hit").isNull()).drop(f"_{flag}_b", f"_{flag}_id", f"_{flag}_hit")
    return out


def filter_valid_references(deliveries: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep deliveries whose four references all exist in the same batch's snapshots."""
    keys = broadcast_if_small(keys)
    out = deliveries
    for _, col, kind in _REFERENCE_CHECKS:
        k = keys.filter(F.col("kind") == kind).select("batch_date", F.col("id").alias(col))
        out = out.join(k, ["batch_date", col], "left_semi")
    return out.select(*deliveries.columns)


# ---------------------------------------------------------------- enrichment


def enrich_deliveries(df: DataFrame) -> DataFrame:
    """Add duration, delay, late flag, distance bucket and pickup calendar parts."""
    delay = minutes_between("scheduled_delivery_time", "actual_delivery_time")
    derived = {
        "delivery_duration_minutes": minutes_between("actual_pickup_time", "actual_delivery_time"),
        "delay_minutes": delay,
        "is_late": is_late(delay),
        "distance_bucket": distance_bucket("distance_km"),
        **calendar_parts("scheduled_pickup_time"),
    }
    return df.withColumns(derived)


# ---------------------------------------------------------------- whole steps


def deduped_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """Typed deliveries, one per (batch_date, delivery_id), null ids removed."""
    return dedupe_deliveries(type_deliveries(delivery_feed))


def transform_deliveries(
    delivery_feed: DataFrame,
    driver_feed: DataFrame,
    vehicle_feed: DataFrame,
    location_feed: DataFrame,
    snapshot_rows: int | None = None,
) -> DataFrame:
    """Processed deliveries of every batch: ``batch_date`` then the 19 fact columns.

    ``snapshot_rows``, the number of raw snapshot rows when already counted,
    bounds the reference key table and spares counting it again.
    """
    keys = snapshot_keys(driver_feed, vehicle_feed, location_feed)
    if snapshot_rows is not None:
        declare_row_bound(keys, snapshot_rows)
    valid = filter_valid_references(deduped_deliveries(delivery_feed), keys)
    return enrich_deliveries(valid).select("batch_date", *DELIVERY_COLUMNS)


def deduped_events(event_feed: DataFrame) -> DataFrame:
    """Typed events, one per (batch_date, event_id), null event and delivery ids removed."""
    return dedupe_events(type_events(event_feed))


def transform_events(event_feed: DataFrame, processed_deliveries: DataFrame) -> DataFrame:
    """Processed events: deduped events whose delivery survived the same batch."""
    survivors = processed_deliveries.select("batch_date", "delivery_id")
    kept = deduped_events(event_feed).join(survivors, ["batch_date", "delivery_id"], "left_semi")
    return kept.select("batch_date", *EVENT_COLUMNS)


def snapshot_drivers(driver_feed: DataFrame) -> DataFrame:
    """Per batch, one typed row per driver id (first by name, hire_date, region)."""
    return dedupe_snapshot(type_drivers(driver_feed), "driver_id", ["name", "hire_date", "region"])


def snapshot_vehicles(vehicle_feed: DataFrame) -> DataFrame:
    """Per batch, one typed row per vehicle id (first by type, then capacity)."""
    return dedupe_snapshot(type_vehicles(vehicle_feed), "vehicle_id", ["type", "capacity_kg"])


def snapshot_locations(location_feed: DataFrame) -> DataFrame:
    """Per batch, one row per location id (first by city, zone, latitude, longitude)."""
    return dedupe_snapshot(
        type_locations(location_feed), "location_id", ["city", "zone", "latitude", "longitude"]
    )
