"""A small hand-made batch with every kind of dirt the cleansing must handle.

All ids, names and times below are made up for the tests. Batch 2026-09-19:
drivers DRV1001-DRV1003 (the last idle), vehicles VEH2001-VEH2002, locations
LOC3001 (Zone-A) and LOC3002 (Zone-B).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BATCH = dt.date(2026, 9, 19)
INGESTED = dt.datetime(2026, 9, 19, 2, 0, 0, tzinfo=dt.timezone.utc)

DELIVERY_COLS = (
    "delivery_id driver_id vehicle_id pickup_location_id delivery_location_id scheduled_pickup_time "
    "actual_pickup_time scheduled_delivery_time actual_delivery_time delivery_status delivery_attempts distance_km"
).split()


def _t(hhmm: str | None) -> str | None:
    if hhmm is None or not hhmm[:1].isdigit():
        return hhmm
    return f"2026-09-19T{hhmm}:00" if len(hhmm) == 5 else f"2026-09-19T{hhmm}"


# id, driver, vehicle, from, to, sched pickup, pickup, sched delivery, delivery, status, attempts, km
DELIVERIES = [
    ("D1", "DRV1001", "VEH2001", "LOC3001", "LOC3002", "08:00", "08:05", "09:00", "09:15", " delivered ", "1", "9.9"),
    ("D1", "DRV1001", "VEH2001", "LOC3001", "LOC3002", "08:00", "08:05", "09:00", "09:15", " delivered ", "1", "9.9"),
    ("D2", "DRV1001", "VEH2001", "LOC3001", "LOC3002", "08:00", "08:00", "09:00", "09:15:30", "DELIVERED", "1", "10.0"),
    ("D3", "DRV1002", "VEH2002", "LOC3002", "LOC3001", "09:00", "08:55", "10:00", "09:55", "DELIVERED", "2", "25.0"),
    ("D4", "DRV1002", "VEH2001", "LOC3002", "LOC3001", "10:00", "10:10", "11:00", None, "FAILED", "3", "50.0"),
    ("D5", "DRV1001", "VEH2002", "LOC3001", "LOC3002", "10:00", None, "11:00", None, "CANCELLED", "1", None),
    ("D6", "DRV1002", "VEH2002", "LOC3001", "LOC3002", "junk", "08:00", "09:00", "10:00", "LOST", "0", "-1.0"),
    (None, "DRV1001", "VEH2001", "LOC3001", "LOC3002", "08:00", "08:00", "09:00", "09:00", "DELIVERED", "1", "5.0"),
    ("D7", "DRV9999", "VEH2001", "LOC3001", "LOC3002", "08:00", "08:00", "09:00", "09:00", "DELIVERED", "1", "5.0"),
    ("D8", "DRV1001", None, "LOC3001", "LOC3002", "08:00", "08:00", "09:00", "09:00", "DELIVERED", "1", "5.0"),
    ("D9", "DRV1001", "VEH2001", "LOC9999", "LOC3002", "08:00", "08:00", "09:00", "09:00", "DELIVERED", "1", "5.0"),
    ("D10", "DRV1001", "VEH2001", "LOC3001", "LOC9999", "08:00", "08:00", "09:00", "09:00", "DELIVERED", "1", "5.0"),
]

# event id, delivery id, time, location
EVENTS = [
    ("E1", "D1", "08:00", "LOC3001"),
    ("E1", "D1", "08:00", "LOC3001"),
    ("E2", "D1", "08:05", "LOC3001"),
    ("E3", "D4", "10:10", "LOC9999"),
    ("E4", "D7", "08:00", "LOC3001"),
    ("E5", None, "08:00", "LOC3001"),
    (None, "D1", "08:00", "LOC3001"),
]


def feeds(spark: SparkSession, batch: dt.date = BATCH, deliveries=None, events=None) -> dict[str, DataFrame]:
    """The five feeds of the dirty batch, shaped like the real feed tables."""
    ing = dt.datetime.combine(batch, dt.time(2, 0), tzinfo=dt.timezone.utc)
    rows = []
    for r in deliveries if deliveries is not None else DELIVERIES:
        rows.append((batch, ing, *[(_t(v) if 5 <= i <= 8 else v) for i, v in enumerate(r)]))
    schema = "batch_date date, ingested_at timestamp, " + ", ".join(f"{c} string" for c in DELIVERY_COLS)
    delivery_feed = spark.createDataFrame(rows, schema)
    ev = [
        (batch, ing, e, d, _t(t), "STATUS_CHANGE", loc, "ASSIGNED")
        for e, d, t, loc in (events if events is not None else EVENTS)
    ]
    event_feed = spark.createDataFrame(
        ev, "batch_date date, ingested_at timestamp, event_id string, delivery_id string, event_timestamp string, "
        "event_type string, location_id string, status string",
    )
    driver_feed = spark.createDataFrame(
        [(batch, ing, f"DRV100{i}", f"Driver {i}", "2024-01-0%d" % i, "North") for i in (1, 2, 3)],
        "batch_date date, ingested_at timestamp, driver_id string, name string, hire_date string, region string",
    )
    vehicle_feed = spark.createDataFrame(
        [(batch, ing, "VEH2001", "van", "500"), (batch, ing, "VEH2002", "bike", "50")],
        "batch_date date, ingested_at timestamp, vehicle_id string, type string, capacity_kg string",
    )
    location_feed = spark.createDataFrame(
        [(batch, ing, "LOC3001", "Alpha", "Zone-A", 1.0, 2.0), (batch, ing, "LOC3002", "Beta", "Zone-B", 3.0, 4.0)],
        "batch_date date, ingested_at timestamp, location_id string, city string, zone string, latitude double, longitude double",
    )
    return {
        "delivery_feed": delivery_feed,
        "event_feed": event_feed,
        "driver_feed": driver_feed,
        "vehicle_feed": vehicle_feed,
        "location_feed": location_feed,
    }
