"""Reference statements of the reports and analytics in portable SQL (DuckDB).

They are a second, independent statement of what each query returns, written
against the raw feeds registered as views under their table names. The tests
run them in DuckDB and compare the rows with the Spark plans. Each constant is
the final SELECT; :func:`with_star_schema` prepends the shared staging and
model definitions from ``star_schema_reference.sql``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def star_schema_ctes() -> str:
    return (_HERE / "star_schema_reference.sql").read_text()


def with_star_schema(select: str) -> str:
    """A complete statement: the model definitions, then ``select``."""
    return star_schema_ctes() + "\n" + select


def _r2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(28,8)), 2) AS DOUBLE)"


def _pct(num: str, den: str) -> str:
    return _r2(f"100.0 * ({num}) / nullif({den}, 0)")


PROCESSED_DELIVERIES = "SELECT * FROM processed_deliveries"
PROCESSED_EVENTS = "SELECT * FROM processed_events"
STAGED_DELIVERIES = "SELECT * FROM stg_deliveries"
FACT_DELIVERY = "SELECT * FROM fact_delivery"
FACT_DELIVERY_EVENT = "SELECT * FROM fact_delivery_event"
DIM_DRIVER = "SELECT * FROM dim_driver"
DIM_VEHICLE = "SELECT * FROM dim_vehicle"
DIM_LOCATION = "SELECT * FROM dim_location"
DIM_DATE = "SELECT * FROM dim_date"
LOGISTICS_DAILY_METRICS = "SELECT * FROM logistics_daily_metrics"
DELIVERY_DELAY_SUMMARY = "SELECT * FROM delivery_delay_summary"

DAILY_PERFORMANCE = "SELECT * FROM logistics_daily_metrics ORDER BY delivery_day NULLS LAST"

ZONE_DELAY_RANKING = (
    "SELECT * FROM delivery_delay_summary ORDER BY late_delivery_rate_pct DESC NULLS LAST, zone NULLS LAST"
)

DRIVER_PERFORMANCE = f"""
SELECT f.driver_id, d.name, d.region,
  count(f.delivery_id) AS total_deliveries,
  count(*) FILTER (WHERE f.delivery_status = 'DELIVERED') AS delivered_deliveries,
  count(*) FILTER (WHERE f.delivery_status = 'FAILED') AS failed_deliveries,
  count(*) FILTER (WHERE f.is_late) AS late_deliveries,
  {_pct("count(*) FILTER (WHERE f.is_late)", "count(f.delivery_id)")} AS late_rate_pct,
  {_r2("avg(f.delivery_attempts)")} AS avg_attempts,
  {_r2("avg(f.distance_km)")} AS avg_distance_km
FROM fact_delivery f JOIN dim_driver d ON f.driver_id = d.driver_id
GROUP BY f.driver_id, d.name, d.region
ORDER BY total_deliveries DESC NULLS LAST, late_rate_pct DESC NULLS LAST, f.driver_id NULLS LAST
"""

VEHICLE_WORKLOAD = f"""
SELECT f.vehicle_id, v.vehicle_type, v.capacity_kg,
  count(f.delivery_id) AS total_deliveries,
  {_r2("sum(f.distance_km)")} AS total_distance_km,
  {_r2("avg(f.distance_km)")} AS avg_distance_km,
  {_r2("avg(f.delivery_attempts)")} AS avg_attempts,
  count(*) FILTER (WHERE f.is_late) AS late_deliveries,
  {_pct("count(*) FILTER (WHERE f.is_late)", "count(f.delivery_id)")} AS late_rate_pct
FROM fact_delivery f JOIN dim_vehicle v ON f.vehicle_id = v.vehicle_id
GROUP BY f.vehicle_id, v.vehicle_type, v.capacity_kg
ORDER BY total_deliveries DESC NULLS LAST, f.vehicle_id NULLS LAST
"""

FAILED_DELIVERIES = """
SELECT f.delivery_id, f.driver_id, f.vehicle_id, p.city AS pickup_city, p.zone AS pickup_zone,
  d.city AS delivery_city, d.zone AS delivery_zone, f.delivery_attempts AS attempts,
  f.distance_km, f.delay_minutes, f.delivery_status AS status
FROM fact_delivery f
LEFT JOIN dim_location p ON f.pickup_location_id = p.location_id
LEFT JOIN dim_location d ON f.delivery_location_id = d.location_id
WHERE f.delivery_status = 'FAILED'
ORDER BY attempts DESC NULLS LAST, f.delay_minutes DESC NULLS LAST, f.distance_km DESC NULLS LAST,
  f.delivery_id NULLS LAST
"""

LATE_TREND = """
SELECT delivery_day, total_deliveries, late_deliveries, late_delivery_rate_pct, avg_delay_minutes
FROM logistics_daily_metrics ORDER BY delivery_day NULLS LAST
"""

DISTANCE_BUCKET_PERFORMANCE = f"""
SELECT distance_bucket, count(*) AS total_deliveries,
  {_r2("avg(delivery_duration_minutes)")} AS avg_duration_minutes,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes,
  {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_rate_pct
FROM fact_delivery GROUP BY distance_bucket
ORDER BY CASE distance_bucket WHEN '0-10km' THEN 0 WHEN '10-25km' THEN 1 WHEN '25-50km' THEN 2
  WHEN '50km+' THEN 3 ELSE 4 END, distance_bucket NULLS LAST
"""

EVENT_TYPE_COUNTS = """
SELECT event_type, status, count(*) AS event_count FROM fact_delivery_event
GROUP BY event_type, status
ORDER BY event_count DESC NULLS LAST, event_type NULLS LAST, status NULLS LAST
"""

PEAK_DELIVERY_HOURS = f"""
SELECT delivery_hour, count(*) AS total_deliveries,
  {_r2("avg(delivery_duration_minutes)")} AS avg_duration_minutes,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes,
  {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_rate_pct
FROM fact_delivery GROUP BY delivery_hour ORDER BY delivery_hour NULLS LAST
"""

DUPLICATE_DELIVERY_KEYS = """
SELECT delivery_id, count(*) AS row_count FROM fact_delivery GROUP BY delivery_id HAVING count(*) > 1
ORDER BY row_count DESC, delivery_id NULLS LAST
"""

DRIVER_DAILY_SCORECARD = f"""
SELECT driver_id, delivery_day, count(*) AS total_deliveries,
  count(*) FILTER (WHERE delivery_status = 'DELIVERED') AS delivered_deliveries,
  count(*) FILTER (WHERE is_late) AS late_deliveries,
  {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_rate_pct,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes,
  {_r2("sum(distance_km)")} AS total_distance_km
FROM fact_delivery WHERE driver_id IS NOT NULL GROUP BY driver_id, delivery_day
"""

ZONE_DAILY_LATE_TREND = f"""
SELECT l.zone, f.delivery_day, count(*) AS total_deliveries,
  count(*) FILTER (WHERE f.is_late) AS late_deliveries,
  {_pct("count(*) FILTER (WHERE f.is_late)", "count(*)")} AS late_rate_pct
FROM fact_delivery f LEFT JOIN dim_location l ON f.delivery_location_id = l.location_id
GROUP BY l.zone, f.delivery_day
"""

LATE_RATE_MOVING_AVERAGE = f"""
SELECT c.date_day,
  count(f.delivery_day) AS deliveries_7d,
  count(*) FILTER (WHERE f.is_late) AS late_7d,
  {_pct("count(*) FILTER (WHERE f.is_late)", "count(f.delivery_day)")} AS late_rate_7d_pct
FROM dim_date c LEFT JOIN fact_delivery f
  ON f.delivery_day BETWEEN c.date_day - 6 AND c.date_day
GROUP BY c.date_day
"""

LOCATION_HOURLY_THROUGHPUT = """
SELECT location_id, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS n_events,
  count(DISTINCT delivery_id) AS n_deliveries
FROM fact_delivery_event WHERE location_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY 1, 2
"""

PICKUP_WAIT_BY_LOCATION = f"""
SELECT pickup_location_id, count(*) AS n_pickups, {_r2("avg(w)")} AS avg_wait_minutes,
  max(w) AS max_wait_minutes, count(*) FILTER (WHERE w > 15) AS late_pickups
FROM (SELECT pickup_location_id,
        (floor(epoch_us(actual_pickup_time) / 1000000) - floor(epoch_us(scheduled_pickup_time) / 1000000)) / 60.0 AS w
      FROM fact_delivery WHERE actual_pickup_time IS NOT NULL AND scheduled_pickup_time IS NOT NULL) t
GROUP BY pickup_location_id
"""

TOP_LATE_DRIVERS_PER_REGION = f"""
SELECT region, CAST(rank AS INTEGER) AS rank, driver_id, late_deliveries, total_deliveries, late_rate_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY late_deliveries DESC NULLS LAST,
    late_rate_pct DESC NULLS LAST, driver_id NULLS LAST) AS rank
  FROM ({DRIVER_PERFORMANCE}) p) t
WHERE rank <= 10
"""

ROUTE_PAIR_PERFORMANCE = f"""
SELECT pickup_location_id, delivery_location_id, count(*) AS total_deliveries,
  {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_rate_pct,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes,
  {_r2("avg(distance_km)")} AS avg_distance_km
FROM fact_delivery GROUP BY pickup_location_id, delivery_location_id
"""

REPEAT_FAILURE_DELIVERIES = """
SELECT f.delivery_id, f.driver_id, f.delivery_status, f.delivery_attempts, f.delivery_day,
  (SELECT count(*) FROM fact_delivery g WHERE g.driver_id = f.driver_id AND g.delivery_status = 'FAILED')
    AS driver_failures
FROM fact_delivery f
WHERE f.delivery_status IN ('FAILED', 'RETURNED') AND f.delivery_attempts >= 3
"""

WEEKLY_SUMMARY = f"""
SELECT CAST(isoyear(delivery_day) AS INTEGER) AS iso_year, delivery_week, count(*) AS total_deliveries,
  count(*) FILTER (WHERE delivery_status = 'DELIVERED') AS delivered_deliveries,
  {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_rate_pct,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes
FROM fact_delivery GROUP BY 1, 2
"""

DELIVERY_LIFECYCLE = """
SELECT delivery_id, count(*) AS n_events, min(event_timestamp) AS first_event_at,
  max(event_timestamp) AS last_event_at,
  arg_max_null(status, event_timestamp::VARCHAR || '|' || event_id) AS last_status,
  (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 60000000.0 AS elapsed_minutes
FROM fact_delivery_event WHERE delivery_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY delivery_id
"""

STUCK_DELIVERIES = f"""
SELECT delivery_id, last_status, last_event_at,
  (epoch_us((SELECT max(event_timestamp) FROM fact_delivery_event)) - epoch_us(last_event_at)) / 60000000.0 AS stuck_minutes
FROM ({DELIVERY_LIFECYCLE}) l
WHERE last_status IS NOT NULL
  AND last_status NOT IN ('DELIVERED', 'FAILED', 'RETURNED', 'CANCELLED')
ORDER BY stuck_minutes DESC NULLS LAST, delivery_id
"""

_RANKED_STATUS_CHANGES = """
SELECT delivery_id, event_id, event_timestamp, status,
  CASE status WHEN 'ASSIGNED' THEN 1 WHEN 'PICKED_UP' THEN 2 WHEN 'IN_TRANSIT' THEN 3
    WHEN 'OUT_FOR_DELIVERY' THEN 4 WHEN 'DELIVERED' THEN 5 WHEN 'FAILED' THEN 5
    WHEN 'RETURNED' THEN 5 WHEN 'CANCELLED' THEN 5 END AS r
FROM fact_delivery_event
WHERE event_type = 'STATUS_CHANGE' AND delivery_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND status IS NOT NULL
"""

EVENT_SEQUENCE_VIOLATIONS = f"""
SELECT delivery_id, event_id, event_timestamp, prev_status, status FROM (
  SELECT *, lag(status) OVER w AS prev_status, lag(r) OVER w AS prev_r
  FROM ({_RANKED_STATUS_CHANGES}) s WHERE r IS NOT NULL
  WINDOW w AS (PARTITION BY delivery_id ORDER BY event_timestamp, event_id)) t
WHERE r < prev_r
"""

STATUS_TRANSITION_COUNTS = f"""
SELECT from_status, to_status, count(*) AS n_transitions FROM (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM ({_RANKED_STATUS_CHANGES}) s
  WINDOW w AS (PARTITION BY delivery_id ORDER BY event_timestamp, event_id)) t
WHERE n > 1 GROUP BY 1, 2
"""

EVENT_GAPS_PER_DELIVERY = """
SELECT delivery_id, count(*) AS n_events, max(gap) AS max_gap_minutes,
  count(*) FILTER (WHERE back) AS n_backwards
FROM (
  SELECT delivery_id,
    (epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER (PARTITION BY delivery_id ORDER BY event_timestamp, event_id))) / 60000000.0 AS gap,
    event_timestamp < lag(event_timestamp) OVER (PARTITION BY delivery_id ORDER BY event_id, event_timestamp) AS back
  FROM fact_delivery_event WHERE delivery_id IS NOT NULL AND event_timestamp IS NOT NULL) t
GROUP BY delivery_id HAVING count(*) >= 2
"""

DRIVER_ROUTE_CHAINS = """
SELECT driver_id, delivery_day, CAST(stop_no AS INTEGER) AS stop_no, delivery_id,
  prev_delivery_location_id, coalesce(stop_no > 1 AND prev_delivery_location_id = pickup_location_id, false) AS chained,
  CASE WHEN stop_no > 1 THEN (floor(epoch_us(scheduled_pickup_time) / 1000000) - floor(epoch_us(prev_sched) / 1000000)) / 60.0 END AS gap_minutes
FROM (
  SELECT *, row_number() OVER w AS stop_no, lag(delivery_location_id) OVER w AS prev_delivery_location_id,
    lag(scheduled_delivery_time) OVER w AS prev_sched
  FROM fact_delivery WHERE driver_id IS NOT NULL AND scheduled_pickup_time IS NOT NULL
  WINDOW w AS (PARTITION BY driver_id, delivery_day ORDER BY scheduled_pickup_time, delivery_id)) t
"""


# ---------------------------------------------------------------- data tests

_NOT_NULL = [
    ("stg_deliveries", "delivery_id", "delivery_id"),
    ("stg_deliveries", "delivery_status", "delivery_id"),
    ("stg_delivery_events", "event_id", "event_id"),
    ("stg_delivery_events", "delivery_id", "event_id"),
    ("stg_drivers", "driver_id", "driver_id"),
    ("stg_vehicles", "vehicle_id", "vehicle_id"),
    ("stg_locations", "location_id", "location_id"),
    ("fact_delivery", "delivery_id", "delivery_id"),
    ("fact_delivery_event", "event_id", "event_id"),
    ("fact_delivery_event", "delivery_id", "event_id"),
    ("dim_driver", "driver_id", "driver_id"),
    ("dim_vehicle", "vehicle_id", "vehicle_id"),
    ("dim_location", "location_id", "location_id"),
]
_UNIQUE = [
    ("stg_deliveries", "delivery_id"), ("stg_delivery_events", "event_id"), ("stg_drivers", "driver_id"),
    ("stg_vehicles", "vehicle_id"), ("stg_locations", "location_id"), ("fact_delivery", "delivery_id"),
    ("fact_delivery_event", "event_id"), ("dim_driver", "driver_id"), ("dim_vehicle", "vehicle_id"),
    ("dim_location", "location_id"),
]
_RELATIONSHIPS = [
    ("fact_delivery", "driver_id", "delivery_id", "dim_driver", "driver_id"),
    ("fact_delivery", "vehicle_id", "delivery_id", "dim_vehicle", "vehicle_id"),
    ("fact_delivery", "pickup_location_id", "delivery_id", "dim_location", "location_id"),
    ("fact_delivery", "delivery_location_id", "delivery_id", "dim_location", "location_id"),
    ("stg_delivery_events", "delivery_id", "event_id", "stg_deliveries", "delivery_id"),
    ("fact_delivery_event", "delivery_id", "event_id", "fact_delivery", "delivery_id"),
]
_STATUSES = "'ASSIGNED', 'PICKED_UP', 'IN_TRANSIT', 'OUT_FOR_DELIVERY', 'DELIVERED', 'FAILED', 'CANCELLED', 'RETURNED'"

CHECK_NOT_NULL_KEYS = "\nUNION ALL\n".join(
    f"SELECT 'not_null_{m}_{c}' AS test_name, "
    f"{'CAST(NULL AS VARCHAR)' if c == k else k} AS row_key, count(*) AS n_records "
    f"FROM {m} WHERE {c} IS NULL GROUP BY 1, 2"
    for m, c, k in _NOT_NULL
)

CHECK_UNIQUE_KEYS = "\nUNION ALL\n".join(
    f"SELECT 'unique_{m}_{c}' AS test_name, {c} AS unique_field, count(*) AS n_records "
    f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for m, c in _UNIQUE
)

CHECK_ACCEPTED_STATUS = f"""
SELECT delivery_status AS value_field, count(*) AS n_records FROM stg_deliveries
WHERE delivery_status IS NOT NULL AND delivery_status NOT IN ({_STATUSES}) GROUP BY 1
"""

CHECK_RELATIONSHIPS = "\nUNION ALL\n".join(
    f"SELECT 'relationships_{c}_{col}' AS test_name, x.{ck} AS child_key, x.{col} AS from_field, "
    f"count(*) AS n_records FROM {c} x WHERE x.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{col}) GROUP BY 1, 2, 3"
    for c, col, ck, p, pk in _RELATIONSHIPS
)

CHECK_NON_NEGATIVE_DISTANCE = "SELECT delivery_id, distance_km FROM fact_delivery WHERE distance_km < 0"
CHECK_VALID_ATTEMPTS = "SELECT delivery_id, delivery_attempts FROM fact_delivery WHERE delivery_attempts < 1"
CHECK_LATE_FLAG = """
SELECT delivery_id, delay_minutes, is_late FROM fact_delivery
WHERE actual_delivery_time IS NOT NULL AND is_late != (delay_minutes > 15)
"""
CHECK_LATE_RATE_RANGE = """
SELECT delivery_day, late_delivery_rate_pct FROM logistics_daily_metrics
WHERE late_delivery_rate_pct < 0 OR late_delivery_rate_pct > 100
"""

_SUITE_PARTS = (
    [f"SELECT 'not_null_{m}_{c}' AS test_name, count(*) AS failures FROM {m} WHERE {c} IS NULL"
     for m, c, _ in _NOT_NULL]
    + [f"SELECT 'unique_{m}_{c}', count(*) FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL "
       f"GROUP BY {c} HAVING count(*) > 1) d" for m, c in _UNIQUE]
    + [f"SELECT 'accepted_values_stg_deliveries_delivery_status', count(DISTINCT delivery_status) "
       f"FROM stg_deliveries WHERE delivery_status NOT IN ({_STATUSES})"]
    + [f"SELECT 'relationships_{c}_{col}', count(*) FROM {c} x WHERE x.{col} IS NOT NULL "
       f"AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{col})" for c, col, _, p, pk in _RELATIONSHIPS]
    + [f"SELECT 'fact_delivery_non_negative_distance', count(*) FROM ({CHECK_NON_NEGATIVE_DISTANCE}) a",
       f"SELECT 'fact_delivery_valid_attempts', count(*) FROM ({CHECK_VALID_ATTEMPTS}) a",
       f"SELECT 'fact_delivery_late_flag_consistency', count(*) FROM ({CHECK_LATE_FLAG}) a",
       f"SELECT 'mart_late_rate_valid', count(*) FROM ({CHECK_LATE_RATE_RANGE}) a"]
)
DATA_QUALITY_SUITE = (
    "SELECT test_name, CAST(failures AS BIGINT) AS failures, failures > 0 AS should_warn, "
    "failures > 0 AS should_error FROM (\n" + "\nUNION ALL\n".join(_SUITE_PARTS) + "\n) s"
)


# ---------------------------------------------------------------- per-batch audits

_METRICS = ["raw_drivers", "raw_vehicles", "raw_locations", "raw_deliveries", "raw_events", "deduped_deliveries",
            "dropped_by_references", "processed_deliveries", "deduped_events", "dropped_orphan_events",
            "processed_events"]

BATCH_ROW_AUDIT = f"""
SELECT d.batch_date, m.metric, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count
FROM (SELECT batch_date FROM delivery_feed UNION SELECT batch_date FROM event_feed
      UNION SELECT batch_date FROM driver_feed UNION SELECT batch_date FROM vehicle_feed
      UNION SELECT batch_date FROM location_feed) d
CROSS JOIN (VALUES {", ".join(f"('{m}')" for m in _METRICS)}) m(metric)
LEFT JOIN (
  SELECT batch_date, 'raw_drivers' AS metric, count(*) AS n FROM driver_feed GROUP BY 1
  UNION ALL SELECT batch_date, 'raw_vehicles', count(*) FROM vehicle_feed GROUP BY 1
  UNION ALL SELECT batch_date, 'raw_locations', count(*) FROM location_feed GROUP BY 1
  UNION ALL SELECT batch_date, 'raw_deliveries', count(*) FROM delivery_feed GROUP BY 1
  UNION ALL SELECT batch_date, 'raw_events', count(*) FROM event_feed GROUP BY 1
  UNION ALL SELECT batch_date, 'deduped_deliveries', count(*) FROM deduped_deliveries GROUP BY 1
  UNION ALL SELECT batch_date, 'processed_deliveries', count(*) FROM processed_deliveries GROUP BY 1
  UNION ALL SELECT x.batch_date, 'dropped_by_references',
    count(*) - (SELECT count(*) FROM processed_deliveries p WHERE p.batch_date = x.batch_date)
    FROM deduped_deliveries x GROUP BY 1
  UNION ALL SELECT batch_date, 'deduped_events', count(*) FROM deduped_events GROUP BY 1
  UNION ALL SELECT batch_date, 'processed_events', count(*) FROM processed_events GROUP BY 1
  UNION ALL SELECT x.batch_date, 'dropped_orphan_events',
    count(*) - (SELECT count(*) FROM processed_events p WHERE p.batch_date = x.batch_date)
    FROM deduped_events x GROUP BY 1
) c ON c.batch_date = d.batch_date AND c.metric = m.metric
"""

DROPPED_DELIVERY_REPORT = """
SELECT * FROM (
  SELECT d.batch_date, d.delivery_id,
    NOT EXISTS (SELECT 1 FROM driver_feed s WHERE s.batch_date = d.batch_date AND s.driver_id = d.driver_id) AS driver_missing,
    NOT EXISTS (SELECT 1 FROM vehicle_feed s WHERE s.batch_date = d.batch_date AND s.vehicle_id = d.vehicle_id) AS vehicle_missing,
    NOT EXISTS (SELECT 1 FROM location_feed s WHERE s.batch_date = d.batch_date AND s.location_id = d.pickup_location_id) AS pickup_missing,
    NOT EXISTS (SELECT 1 FROM location_feed s WHERE s.batch_date = d.batch_date AND s.location_id = d.delivery_location_id) AS dropoff_missing
  FROM deduped_deliveries d) t
WHERE driver_missing OR vehicle_missing OR pickup_missing OR dropoff_missing
"""

_EVENT_SURVIVORS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date, event_id ORDER BY delivery_id NULLS LAST,
    event_timestamp NULLS LAST, event_type NULLS LAST, location_id NULLS LAST, status NULLS LAST) AS rn
  FROM typed_events WHERE event_id IS NOT NULL) t WHERE rn = 1
"""

DROPPED_EVENT_REPORT = f"""
SELECT batch_date, event_id, delivery_id, 'null_event_id' AS reason FROM typed_events WHERE event_id IS NULL
UNION ALL
SELECT batch_date, event_id, delivery_id, 'null_delivery_id' FROM ({_EVENT_SURVIVORS}) s WHERE delivery_id IS NULL
UNION ALL
SELECT s.batch_date, s.event_id, s.delivery_id,
  CASE WHEN EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.delivery_id = s.delivery_id
                    AND p.batch_date < s.batch_date) THEN 'earlier_batch' ELSE 'unknown_delivery' END
FROM ({_EVENT_SURVIVORS}) s
WHERE s.delivery_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.batch_date = s.batch_date AND p.delivery_id = s.delivery_id)
"""

LATE_ARRIVING_RECORDS = """
SELECT feed, batch_date, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS n_records FROM (
  SELECT 'deliveries' AS feed, batch_date, batch_date - CAST(scheduled_pickup_time AS DATE) AS lag_days FROM typed_deliveries
  UNION ALL
  SELECT 'events', batch_date, batch_date - CAST(event_timestamp AS DATE) FROM typed_events) t
WHERE lag_days > 0 GROUP BY 1, 2, 3
"""

DELIVERY_CORRECTIONS_HISTORY = """
SELECT delivery_id, batch_date, CAST(version AS INTEGER) AS version, delivery_status, prev_status,
  delivery_attempts, changed FROM (
  SELECT delivery_id, batch_date, delivery_status, delivery_attempts,
    row_number() OVER w AS version, count(*) OVER (PARTITION BY delivery_id) AS n,
    lag(delivery_status) OVER w AS prev_status,
    CASE WHEN row_number() OVER w = 1 THEN false ELSE
      (delivery_status IS DISTINCT FROM lag(delivery_status) OVER w)
      OR (delivery_attempts IS DISTINCT FROM lag(delivery_attempts) OVER w)
      OR (actual_delivery_time IS DISTINCT FROM lag(actual_delivery_time) OVER w) END AS changed
  FROM processed_deliveries WINDOW w AS (PARTITION BY delivery_id ORDER BY batch_date)) t
WHERE n >= 2
"""

DRIVER_HISTORY = """
SELECT driver_id, name, hire_date, region, batch_date AS valid_from,
  CAST(lead(batch_date) OVER v - 1 AS DATE) AS valid_to, lead(batch_date) OVER v IS NULL AS is_current
FROM (
  SELECT *, row_number() OVER w = 1
    OR (name IS DISTINCT FROM lag(name) OVER w) OR (hire_date IS DISTINCT FROM lag(hire_date) OVER w)
    OR (region IS DISTINCT FROM lag(region) OVER w) AS is_new
  FROM (
    SELECT * FROM (
      SELECT batch_date, driver_id, name, hire_date, region,
        row_number() OVER (PARTITION BY batch_date, driver_id ORDER BY name NULLS LAST, hire_date NULLS LAST,
                           region NULLS LAST) AS rn
      FROM driver_feed WHERE driver_id IS NOT NULL) a WHERE rn = 1) daily
  WINDOW w AS (PARTITION BY driver_id ORDER BY batch_date)) t
WHERE is_new
WINDOW v AS (PARTITION BY driver_id ORDER BY batch_date)
"""

_SNAPSHOTS = {
    "drivers": """SELECT batch_date, driver_id AS id, ROW(name, hd, region) AS vals FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_date, driver_id ORDER BY name NULLS LAST,
          hd NULLS LAST, region NULLS LAST) AS rn FROM (SELECT batch_date, driver_id, name,
          CASE WHEN regexp_full_match(hire_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(hire_date AS DATE) END AS hd,
          region FROM driver_feed WHERE driver_id IS NOT NULL) s) t WHERE rn = 1""",
    "vehicles": """SELECT batch_date, vehicle_id AS id, ROW(type, cap) AS vals FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_date, vehicle_id ORDER BY type NULLS LAST,
          capacity_kg NULLS LAST) AS rn FROM (SELECT batch_date, vehicle_id, type, capacity_kg,
          CAST(trunc(CASE WHEN regexp_full_match(trim(capacity_kg, E' \\t\\n\\r'), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
            THEN TRY_CAST(trim(capacity_kg, E' \\t\\n\\r') AS DOUBLE) END) AS BIGINT) AS cap
          FROM vehicle_feed WHERE vehicle_id IS NOT NULL) s) t WHERE rn = 1""",
    "locations": """SELECT batch_date, location_id AS id, ROW(city, zone, latitude, longitude) AS vals FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_date, location_id ORDER BY city NULLS LAST,
          zone NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn
        FROM location_feed WHERE location_id IS NOT NULL) t WHERE rn = 1""",
}

SNAPSHOT_DRIFT = "\nUNION ALL\n".join(
    f"""SELECT '{dim}' AS dimension, coalesce(c.batch_date, p.batch_date) AS batch_date,
  count(*) FILTER (WHERE p.id IS NULL) AS added, count(*) FILTER (WHERE c.id IS NULL) AS dropped,
  count(*) FILTER (WHERE c.id IS NOT NULL AND p.id IS NOT NULL AND c.vals IS DISTINCT FROM p.vals) AS changed
FROM (SELECT s.* FROM ({sql}) s JOIN (SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev
      FROM (SELECT DISTINCT batch_date FROM ({sql}) q) x) d ON s.batch_date = d.batch_date WHERE d.prev IS NOT NULL) c
FULL OUTER JOIN (
  SELECT d.batch_date, s.id, s.vals FROM ({sql}) s JOIN (SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS prev
      FROM (SELECT DISTINCT batch_date FROM ({sql}) q) x) d ON s.batch_date = d.prev) p
  ON c.batch_date = p.batch_date AND c.id = p.id
GROUP BY 2"""
    for dim, sql in _SNAPSHOTS.items()
)


# ---------------------------------------------------------------- raw feed profile

_ISO = r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?"
_NUM = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def _parses(column: str) -> str:
    """SQL condition: the raw text of ``column`` types as the batch transform types it."""
    if column.endswith("_time"):
        return (f"regexp_full_match({column}, '{_ISO}') AND TRY_CAST(regexp_extract({column}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)"
                f" || ' ' || regexp_extract({column}, '[T ](\\d{{2}}:\\d{{2}}:\\d{{2}})', 1) AS TIMESTAMP) IS NOT NULL")
    if column in ("delivery_attempts", "distance_km"):
        trimmed = f"trim({column}, E' \\t\\n\\r')"
        cast = f"TRY_CAST({trimmed} AS DOUBLE)"
        if column == "delivery_attempts":
            cast = f"TRY_CAST(trunc({cast}) AS INTEGER)"
        return f"regexp_full_match({trimmed}, '{_NUM}') AND {cast} IS NOT NULL"
    return "true"


_PROFILED = [
    "delivery_id", "driver_id", "vehicle_id", "pickup_location_id", "delivery_location_id",
    "scheduled_pickup_time", "actual_pickup_time", "scheduled_delivery_time", "actual_delivery_time",
    "delivery_status", "delivery_attempts", "distance_km",
]

DELIVERY_FEED_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT batch_date, '{c}' AS column_name, count(*) AS n_rows,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '') AS n_empty,
  count(DISTINCT {c}) AS n_distinct,
  count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> ''
                   AND NOT coalesce({_parses(c)}, false)) AS n_unparseable
FROM delivery_feed GROUP BY batch_date"""
    for c in _PROFILED
)


def _daily_figures(row: str) -> str:
    """The daily mart's figures over joined rows ``row``, whose columns are null where a day has none."""
    averages = [("delivery_duration_minutes", "avg_delivery_duration_minutes"), ("delay_minutes", "avg_delay_minutes"),
                ("delivery_attempts", "avg_delivery_attempts"), ("distance_km", "avg_distance_km")]
    late = f"count(*) FILTER (WHERE {row}.is_late)"
    return f"""count({row}.delivery_id) AS total_deliveries,
  count(*) FILTER (WHERE {row}.delivery_status = 'DELIVERED') AS delivered_deliveries,
  count(*) FILTER (WHERE {row}.delivery_status = 'FAILED') AS failed_deliveries,
  {late} AS late_deliveries, {_pct(late, f"count({row}.delivery_id)")} AS late_delivery_rate_pct,
  """ + ", ".join(f"{_r2(f'avg({row}.{c})')} AS {name}" for c, name in averages)


# Staging as it stood after each batch, rebuilt from all earlier batches.
INCREMENTAL_DAILY_METRICS = f"""
SELECT * FROM (
  WITH known AS (
    SELECT cut, p.*, row_number() OVER (PARTITION BY cut, delivery_id ORDER BY p.batch_date DESC) AS version
    FROM (SELECT DISTINCT batch_date AS cut FROM processed_deliveries) JOIN processed_deliveries p ON p.batch_date <= cut
  ),
  touched AS (
    SELECT cut, delivery_day FROM known WHERE batch_date = cut
    UNION
    SELECT old.cut, old.delivery_day FROM known old JOIN known new USING (cut, delivery_id)
    WHERE new.batch_date = cut AND old.version = 2
  )
  SELECT t.cut AS batch_date, t.delivery_day, {_daily_figures("k")}
  FROM touched t LEFT JOIN known k ON k.cut = t.cut AND k.version = 1 AND k.delivery_day IS NOT DISTINCT FROM t.delivery_day
  GROUP BY t.cut, t.delivery_day
)"""

_LOADED = {
    "dim_driver": ("driver_feed", "driver_id"), "dim_vehicle": ("vehicle_feed", "vehicle_id"), "dim_location": ("location_feed", "location_id"),
    "fact_delivery": ("processed_deliveries", "delivery_id"), "fact_delivery_event": ("processed_events", "event_id"),
}
STAGING_LOAD_SUMMARY = f"""
SELECT * FROM (
  WITH loads AS ({" UNION ALL ".join(f"SELECT DISTINCT '{name}' AS dataset, batch_date, {key} AS id FROM {table} WHERE {key} IS NOT NULL" for name, (table, key) in _LOADED.items())}),
  marked AS (SELECT *, batch_date = min(batch_date) OVER (PARTITION BY dataset, id) AS fresh FROM loads),
  days AS ({" UNION ".join(f"SELECT batch_date FROM {feed}" for feed in ("delivery_feed", "event_feed", "driver_feed", "vehicle_feed", "location_feed"))}),
  counted AS (
    SELECT days.batch_date, d.dataset, count(m.id) AS loaded_rows, count(*) FILTER (WHERE m.fresh) AS inserted_rows
    FROM days CROSS JOIN (VALUES {", ".join(f"('{name}')" for name in _LOADED)}) d(dataset)
    LEFT JOIN marked m ON m.batch_date = days.batch_date AND m.dataset = d.dataset
    GROUP BY days.batch_date, d.dataset
  )
  SELECT batch_date, dataset, 'success' AS status, loaded_rows, inserted_rows, loaded_rows - inserted_rows AS updated_rows,
    CAST(sum(inserted_rows) OVER (PARTITION BY dataset ORDER BY batch_date) AS BIGINT) AS staged_rows
  FROM counted
)"""

_DASHBOARD = ["delivery_day", "zone", "region", "vehicle_type"]
OPERATIONS_DASHBOARD = f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in _DASHBOARD)}) AS grouped_by,
  delivery_day, zone, region, vehicle_type, count(*) AS total_deliveries,
  count(*) FILTER (WHERE delivery_status = 'DELIVERED') AS delivered_deliveries,
  count(*) FILTER (WHERE delivery_status = 'FAILED') AS failed_deliveries,
  count(*) FILTER (WHERE is_late) AS late_deliveries, {_pct("count(*) FILTER (WHERE is_late)", "count(*)")} AS late_delivery_rate_pct,
  {_r2("avg(delay_minutes)")} AS avg_delay_minutes, count(DISTINCT driver_id) AS active_drivers
FROM (SELECT f.*, l.zone, d.region, v.vehicle_type FROM fact_delivery f
  LEFT JOIN dim_location l ON l.location_id = f.delivery_location_id
  LEFT JOIN dim_driver d ON d.driver_id = f.driver_id LEFT JOIN dim_vehicle v ON v.vehicle_id = f.vehicle_id)
GROUP BY CUBE (delivery_day, zone, region, vehicle_type) HAVING count(*) > 0"""

_SLIP = "epoch(date_trunc('second', actual_pickup_time)) - epoch(date_trunc('second', scheduled_pickup_time))"
_DELAY = "epoch(date_trunc('second', actual_delivery_time)) - epoch(date_trunc('second', scheduled_delivery_time))"
LATE_DELIVERY_CAUSES = f"""
SELECT delivery_id, driver_id, pickup_location_id, delay_minutes, slip / 60 AS pickup_slip_minutes, (delay - slip) / 60 AS transit_overrun_minutes,
  CASE WHEN slip IS NULL THEN 'unknown' WHEN slip > delay - slip THEN 'pickup' WHEN slip < delay - slip THEN 'transit' ELSE 'both' END AS cause
FROM (SELECT *, {_SLIP} AS slip, {_DELAY} AS delay FROM fact_delivery WHERE is_late)"""

_FINAL = "IN ('DELIVERED', 'FAILED', 'RETURNED', 'CANCELLED')"
RECONCILE_DELIVERY_STATUS = f"""
SELECT * FROM (
  SELECT d.delivery_id, d.delivery_day, d.delivery_status, e.status AS event_status, e.event_timestamp AS event_at,
    CASE WHEN d.delivery_status {_FINAL} AND e.status IS NULL THEN 'no_final_event'
      WHEN d.delivery_status {_FINAL} AND d.delivery_status <> e.status THEN 'conflict'
      WHEN NOT coalesce(d.delivery_status {_FINAL}, false) AND e.status IS NOT NULL THEN 'record_behind' END AS mismatch
  FROM stg_deliveries d LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) AS place
    FROM fact_delivery_event WHERE status {_FINAL}) e ON e.delivery_id = d.delivery_id AND e.place = 1
) WHERE mismatch IS NOT NULL"""


_TRIMMED = "trim(capacity_kg, E' \\t\\n\\r')"
_CAPACITY = f"CAST(trunc(CASE WHEN regexp_full_match({_TRIMMED}, '{_NUM}') THEN TRY_CAST({_TRIMMED} AS DOUBLE) END) AS BIGINT)"
_VEHICLES = f"(SELECT * REPLACE ({_CAPACITY} AS capacity_kg) FROM vehicle_feed)"
_HIRED = "CASE WHEN regexp_full_match(hire_date, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(hire_date AS DATE) END"


def _as_of(feed: str, key: str, fact_key: str, value: str, order: list[str]) -> str:
    """The value of the newest snapshot row of a delivery's id on or before its day."""
    return f"""(SELECT {value} FROM {feed} s WHERE s.{key} = f.{fact_key} AND s.batch_date <= f.delivery_day
  ORDER BY s.batch_date DESC, {", ".join(f"{c} NULLS LAST" for c in order)} LIMIT 1)"""


_PLACE = ["city", "zone", "latitude", "longitude"]
FACT_DELIVERY_AS_OF = f"""
SELECT delivery_id, delivery_day, driver_id, {_as_of("driver_feed", "driver_id", "driver_id", "region", ["name", _HIRED, "region"])} AS driver_region,
  vehicle_id, {_as_of(_VEHICLES, "vehicle_id", "vehicle_id", "type", ["type", "capacity_kg"])} AS vehicle_type,
  {_as_of(_VEHICLES, "vehicle_id", "vehicle_id", "capacity_kg", ["type", "capacity_kg"])} AS capacity_kg,
  {_as_of("location_feed", "location_id", "pickup_location_id", "zone", _PLACE)} AS pickup_zone,
  {_as_of("location_feed", "location_id", "delivery_location_id", "zone", _PLACE)} AS delivery_zone, delivery_status, is_late
FROM stg_deliveries f"""

# At its peak a load has just gained a delivery, so the moments of pickup are enough.
VEHICLE_CAPACITY_UTILISATION = r"""
, weighings AS (
  SELECT delivery_id, batch_date,
    CASE WHEN regexp_full_match(trim(weight_kg, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(weight_kg, E' \t\n\r') AS DOUBLE) END AS kg
  FROM parcel_weight_feed WHERE delivery_id IS NOT NULL
), weights AS (
  SELECT delivery_id, max(kg) FILTER (WHERE kg >= 0) AS kg FROM weighings w
  WHERE batch_date = (SELECT max(batch_date) FROM weighings l WHERE l.delivery_id = w.delivery_id)
  GROUP BY delivery_id
), loads AS (
  SELECT f.*, w.kg FROM fact_delivery f LEFT JOIN weights w ON f.delivery_id = w.delivery_id
  WHERE f.vehicle_id IS NOT NULL AND f.delivery_day IS NOT NULL
), peaks AS (
  SELECT vehicle_id, delivery_day, max(kg) AS kg FROM (
    SELECT a.vehicle_id, a.delivery_day, a.scheduled_pickup_time, sum(b.kg) AS kg
    FROM (SELECT DISTINCT vehicle_id, delivery_day, scheduled_pickup_time FROM loads) a
    JOIN loads b ON a.vehicle_id = b.vehicle_id AND a.delivery_day = b.delivery_day
      AND b.scheduled_pickup_time <= a.scheduled_pickup_time AND a.scheduled_pickup_time < b.scheduled_delivery_time
    GROUP BY ALL) m
  GROUP BY ALL
)
SELECT l.vehicle_id, l.delivery_day, v.capacity_kg, count(*) AS total_deliveries, count(*) - count(l.kg) AS unweighed_deliveries,
  coalesce(sum(l.kg), 0) AS total_weight_kg, coalesce(any_value(p.kg), 0) AS peak_weight_kg,
  100 * coalesce(any_value(p.kg), 0) / nullif(v.capacity_kg, 0) AS utilisation_pct
FROM loads l JOIN dim_vehicle v ON l.vehicle_id = v.vehicle_id
LEFT JOIN peaks p ON l.vehicle_id = p.vehicle_id AND l.delivery_day = p.delivery_day
GROUP BY l.vehicle_id, l.delivery_day, v.capacity_kg
"""

RECOVER_REJECTED_RECORDS = """
, rejected_deliveries AS (
  SELECT d.* FROM deduped_deliveries d
  WHERE NOT EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.batch_date = d.batch_date AND p.delivery_id = d.delivery_id)
), recovered_deliveries AS (
  SELECT d.* FROM rejected_deliveries d
  WHERE d.batch_date = (SELECT max(batch_date) FROM rejected_deliveries r WHERE r.delivery_id = d.delivery_id)
    AND NOT EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.delivery_id = d.delivery_id AND p.batch_date >= d.batch_date)
    AND d.driver_id IN (SELECT driver_id FROM dim_driver) AND d.vehicle_id IN (SELECT vehicle_id FROM dim_vehicle)
    AND d.pickup_location_id IN (SELECT location_id FROM dim_location)
    AND d.delivery_location_id IN (SELECT location_id FROM dim_location)
), rejected_events AS (
  SELECT e.* FROM deduped_events e
  WHERE NOT EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.batch_date = e.batch_date AND p.delivery_id = e.delivery_id)
), recovered_events AS (
  SELECT e.* FROM rejected_events e
  WHERE e.batch_date = (SELECT max(batch_date) FROM rejected_events r WHERE r.event_id = e.event_id)
    AND NOT EXISTS (SELECT 1 FROM processed_events p WHERE p.event_id = e.event_id AND p.batch_date >= e.batch_date)
    AND (e.delivery_id IN (SELECT delivery_id FROM stg_deliveries) OR e.delivery_id IN (SELECT delivery_id FROM recovered_deliveries))
)
SELECT 'delivery' AS entity, delivery_id AS record_id, delivery_id, batch_date,
  CASE WHEN delivery_id IN (SELECT delivery_id FROM stg_deliveries) THEN 'update' ELSE 'insert' END AS action
FROM recovered_deliveries
UNION ALL
SELECT 'event', event_id, delivery_id, batch_date,
  CASE WHEN event_id IN (SELECT event_id FROM stg_delivery_events) THEN 'update' ELSE 'insert' END
FROM recovered_events
"""
