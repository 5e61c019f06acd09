"""Names, column lists and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Statuses a staged delivery may hold (the accepted-values data test).
ACCEPTED_STATUSES = [
    "ASSIGNED",
    "PICKED_UP",
    "IN_TRANSIT",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "FAILED",
    "CANCELLED",
    "RETURNED",
]

# Statuses after which a delivery does not move any more.
TERMINAL_STATUSES = ["DELIVERED", "FAILED", "RETURNED", "CANCELLED"]

# Position of each status along a delivery's life; every terminal status is last.
LIFECYCLE_RANK = {
    "ASSIGNED": 1,
    "PICKED_UP": 2,
    "IN_TRANSIT": 3,
    "OUT_FOR_DELIVERY": 4,
    "DELIVERED": 5,
    "FAILED": 5,
    "RETURNED": 5,
    "CANCELLED": 5,
}

# A delivery is late when it arrives more than this many minutes after schedule.
LATE_THRESHOLD_MINUTES = 15

# Distance bucket labels, nearest first, with their exclusive upper bounds in km.
DISTANCE_BUCKETS = [("0-10km", 10.0), ("10-25km", 25.0), ("25-50km", 50.0)]
FAR_BUCKET = "50km+"
BUCKET_ORDER = ["0-10km", "10-25km", "25-50km", "50km+"]

# Raw feed tables and the record columns each carries (besides batch_date, ingested_at).
DELIVERY_FIELDS = [
    "delivery_id",
    "driver_id",
    "vehicle_id",
    "pickup_location_id",
    "delivery_location_id",
    "scheduled_pickup_time",
    "actual_pickup_time",
    "scheduled_delivery_time",
    "actual_delivery_time",
    "delivery_status",
    "delivery_attempts",
    "distance_km",
]
EVENT_FIELDS = ["event_id", "delivery_id", "event_timestamp", "event_type", "location_id", "status"]
DRIVER_FIELDS = ["driver_id", "name", "hire_date", "region"]
VEHICLE_FIELDS = ["vehicle_id", "type", "capacity_kg"]
LOCATION_FIELDS = ["location_id", "city", "zone", "latitude", "longitude"]

DELIVERY_TIME_FIELDS = [
    "scheduled_pickup_time",
    "actual_pickup_time",
    "scheduled_delivery_time",
    "actual_delivery_time",
]

# Entity name in the landing zone -> (feed table, key column, record fields).
ENTITIES = {
    "drivers": ("driver_feed", "driver_id", DRIVER_FIELDS),
    "vehicles": ("vehicle_feed", "vehicle_id", VEHICLE_FIELDS),
    "locations": ("location_feed", "location_id", LOCATION_FIELDS),
    "deliveries": ("delivery_feed", "delivery_id", DELIVERY_FIELDS),
    "delivery_events": ("event_feed", "event_id", EVENT_FIELDS),
}
ENTITY_ORDER = ["drivers", "vehicles", "locations", "deliveries", "delivery_events"]

# Typed shapes of the staging tables and the delivery fact.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.StringType()),
        T.StructField("driver_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("pickup_location_id", T.StringType()),
        T.StructField("delivery_location_id", T.StringType()),
        T.StructField("scheduled_pickup_time", T.TimestampNTZType()),
        T.StructField("actual_pickup_time", T.TimestampNTZType()),
        T.StructField("scheduled_delivery_time", T.TimestampNTZType()),
        T.StructField("actual_delivery_time", T.TimestampNTZType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("delivery_attempts", T.IntegerType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("delivery_duration_minutes", T.DoubleType()),
        T.StructField("delay_minutes", T.DoubleType()),
        T.StructField("is_late", T.BooleanType()),
        T.StructField("distance_bucket", T.StringType()),
        T.StructField("delivery_hour", T.IntegerType()),
        T.StructField("delivery_day", T.DateType()),
        T.StructField("delivery_week", T.IntegerType()),
    ]
)
DELIVERY_COLUMNS = DELIVERY_SCHEMA.names

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
EVENT_COLUMNS = EVENT_SCHEMA.names

DRIVER_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("region", T.StringType()),
    ]
)
VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("capacity_kg", T.LongType()),
    ]
)
LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Staging table name -> (typed schema, key columns).
STAGING_TABLES = {
    "stg_deliveries": (DELIVERY_SCHEMA, ["delivery_id"]),
    "stg_delivery_events": (EVENT_SCHEMA, ["event_id"]),
    "stg_drivers": (DRIVER_SCHEMA, ["driver_id"]),
    "stg_vehicles": (VEHICLE_SCHEMA, ["vehicle_id"]),
    "stg_locations": (LOCATION_SCHEMA, ["location_id"]),
}
