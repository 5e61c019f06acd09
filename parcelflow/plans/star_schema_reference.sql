-- Reference statement of the star schema in portable SQL (DuckDB dialect),
-- over the raw feeds registered as views delivery_feed, event_feed,
-- driver_feed, vehicle_feed and location_feed. Used by the tests as an
-- independent second implementation; each query appends its own SELECT.
WITH
typed_deliveries AS (
  SELECT batch_date, delivery_id, driver_id, vehicle_id, pickup_location_id, delivery_location_id,
    CASE WHEN regexp_full_match(scheduled_pickup_time, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(scheduled_pickup_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(scheduled_pickup_time, '[T ](\d{2}:\d{2}:\d{2})', 1) || left(regexp_extract(scheduled_pickup_time, ':\d{2}(\.\d+)', 1), 7) AS TIMESTAMP)
           - to_seconds(CASE WHEN regexp_extract(scheduled_pickup_time, '([+-]\d{2}):(\d{2})$', 1) = '' THEN 0
                ELSE (CASE WHEN left(regexp_extract(scheduled_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(regexp_extract(scheduled_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 2, 2) AS INTEGER) * 3600
                        + CAST(substr(regexp_extract(scheduled_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 5, 2) AS INTEGER) * 60) END)
    END AS scheduled_pickup_time,
    CASE WHEN regexp_full_match(actual_pickup_time, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(actual_pickup_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(actual_pickup_time, '[T ](\d{2}:\d{2}:\d{2})', 1) || left(regexp_extract(actual_pickup_time, ':\d{2}(\.\d+)', 1), 7) AS TIMESTAMP)
           - to_seconds(CASE WHEN regexp_extract(actual_pickup_time, '([+-]\d{2}):(\d{2})$', 1) = '' THEN 0
                ELSE (CASE WHEN left(regexp_extract(actual_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(regexp_extract(actual_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 2, 2) AS INTEGER) * 3600
                        + CAST(substr(regexp_extract(actual_pickup_time, '([+-]\d{2}):(\d{2})$', 0), 5, 2) AS INTEGER) * 60) END)
    END AS actual_pickup_time,
    CASE WHEN regexp_full_match(scheduled_delivery_time, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(scheduled_delivery_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(scheduled_delivery_time, '[T ](\d{2}:\d{2}:\d{2})', 1) || left(regexp_extract(scheduled_delivery_time, ':\d{2}(\.\d+)', 1), 7) AS TIMESTAMP)
           - to_seconds(CASE WHEN regexp_extract(scheduled_delivery_time, '([+-]\d{2}):(\d{2})$', 1) = '' THEN 0
                ELSE (CASE WHEN left(regexp_extract(scheduled_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(regexp_extract(scheduled_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 2, 2) AS INTEGER) * 3600
                        + CAST(substr(regexp_extract(scheduled_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 5, 2) AS INTEGER) * 60) END)
    END AS scheduled_delivery_time,
    CASE WHEN regexp_full_match(actual_delivery_time, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(actual_delivery_time, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(actual_delivery_time, '[T ](\d{2}:\d{2}:\d{2})', 1) || left(regexp_extract(actual_delivery_time, ':\d{2}(\.\d+)', 1), 7) AS TIMESTAMP)
           - to_seconds(CASE WHEN regexp_extract(actual_delivery_time, '([+-]\d{2}):(\d{2})$', 1) = '' THEN 0
                ELSE (CASE WHEN left(regexp_extract(actual_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(regexp_extract(actual_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 2, 2) AS INTEGER) * 3600
                        + CAST(substr(regexp_extract(actual_delivery_time, '([+-]\d{2}):(\d{2})$', 0), 5, 2) AS INTEGER) * 60) END)
    END AS actual_delivery_time,
    upper(trim(delivery_status, ' ')) AS delivery_status,
    CAST(trunc(CASE WHEN regexp_full_match(trim(delivery_attempts, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(delivery_attempts, E' \t\n\r') AS DOUBLE) END) AS INTEGER) AS delivery_attempts,
    CASE WHEN regexp_full_match(trim(distance_km, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(distance_km, E' \t\n\r') AS DOUBLE) END AS distance_km
  FROM delivery_feed
),
deduped_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, delivery_id ORDER BY
      driver_id NULLS LAST, vehicle_id NULLS LAST, pickup_location_id NULLS LAST, delivery_location_id NULLS LAST,
      scheduled_pickup_time NULLS LAST, actual_pickup_time NULLS LAST, scheduled_delivery_time NULLS LAST,
      actual_delivery_time NULLS LAST, delivery_status NULLS LAST, delivery_attempts NULLS LAST, distance_km NULLS LAST) AS rn
    FROM typed_deliveries) t
  WHERE rn = 1 AND delivery_id IS NOT NULL
),
valid_deliveries AS (
  SELECT d.* FROM deduped_deliveries d
  WHERE EXISTS (SELECT 1 FROM driver_feed s WHERE s.batch_date = d.batch_date AND s.driver_id = d.driver_id)
    AND EXISTS (SELECT 1 FROM vehicle_feed s WHERE s.batch_date = d.batch_date AND s.vehicle_id = d.vehicle_id)
    AND EXISTS (SELECT 1 FROM location_feed s WHERE s.batch_date = d.batch_date AND s.location_id = d.pickup_location_id)
    AND EXISTS (SELECT 1 FROM location_feed s WHERE s.batch_date = d.batch_date AND s.location_id = d.delivery_location_id)
),
processed_deliveries AS (
  SELECT batch_date, delivery_id, driver_id, vehicle_id, pickup_location_id, delivery_location_id,
    scheduled_pickup_time, actual_pickup_time, scheduled_delivery_time, actual_delivery_time,
    delivery_status, delivery_attempts, distance_km,
    (floor(epoch_us(actual_delivery_time) / 1000000) - floor(epoch_us(actual_pickup_time) / 1000000)) / 60.0 AS delivery_duration_minutes,
    (floor(epoch_us(actual_delivery_time) / 1000000) - floor(epoch_us(scheduled_delivery_time) / 1000000)) / 60.0 AS delay_minutes,
    coalesce((floor(epoch_us(actual_delivery_time) / 1000000) - floor(epoch_us(scheduled_delivery_time) / 1000000)) / 60.0 > 15, false) AS is_late,
    CASE WHEN distance_km < 10 THEN '0-10km' WHEN distance_km < 25 THEN '10-25km' WHEN distance_km < 50 THEN '25-50km' ELSE '50km+' END AS distance_bucket,
    CAST(hour(scheduled_pickup_time) AS INTEGER) AS delivery_hour,
    CAST(scheduled_pickup_time AS DATE) AS delivery_day,
    CAST(weekofyear(scheduled_pickup_time) AS INTEGER) AS delivery_week
  FROM valid_deliveries
),
typed_events AS (
  SELECT batch_date, event_id, delivery_id,
    CASE WHEN regexp_full_match(event_timestamp, '(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
      THEN TRY_CAST(regexp_extract(event_timestamp, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || regexp_extract(event_timestamp, '[T ](\d{2}:\d{2}:\d{2})', 1) || left(regexp_extract(event_timestamp, ':\d{2}(\.\d+)', 1), 7) AS TIMESTAMP)
           - to_seconds(CASE WHEN regexp_extract(event_timestamp, '([+-]\d{2}):(\d{2})$', 1) = '' THEN 0
                ELSE (CASE WHEN left(regexp_extract(event_timestamp, '([+-]\d{2}):(\d{2})$', 0), 1) = '-' THEN -1 ELSE 1 END)
                     * (CAST(substr(regexp_extract(event_timestamp, '([+-]\d{2}):(\d{2})$', 0), 2, 2) AS INTEGER) * 3600
                        + CAST(substr(regexp_extract(event_timestamp, '([+-]\d{2}):(\d{2})$', 0), 5, 2) AS INTEGER) * 60) END)
    END AS event_timestamp,
    event_type, location_id, upper(trim(status, ' ')) AS status
  FROM event_feed
),
deduped_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_date, event_id ORDER BY
      delivery_id NULLS LAST, event_timestamp NULLS LAST, event_type NULLS LAST, location_id NULLS LAST, status NULLS LAST) AS rn
    FROM typed_events) t
  WHERE rn = 1 AND event_id IS NOT NULL AND delivery_id IS NOT NULL
),
processed_events AS (
  SELECT e.batch_date, e.event_id, e.delivery_id, e.event_timestamp, e.event_type, e.location_id, e.status
  FROM deduped_events e
  WHERE EXISTS (SELECT 1 FROM processed_deliveries p WHERE p.batch_date = e.batch_date AND p.delivery_id = e.delivery_id)
),
stg_deliveries AS (
  SELECT * EXCLUDE (batch_date, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY batch_date DESC) AS rn FROM processed_deliveries) t
  WHERE rn = 1
),
stg_delivery_events AS (
  SELECT * EXCLUDE (batch_date, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date DESC) AS rn FROM processed_events) t
  WHERE rn = 1
),
stg_drivers AS (
  SELECT driver_id, name, hire_date, region FROM (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY batch_date DESC, name NULLS LAST, hire_date NULLS LAST, region NULLS LAST) AS rn
    FROM (SELECT batch_date, driver_id, name,
                 CASE WHEN regexp_full_match(hire_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(hire_date AS DATE) END AS hire_date,
                 region
          FROM driver_feed WHERE driver_id IS NOT NULL) s) t
  WHERE rn = 1
),
stg_vehicles AS (
  SELECT vehicle_id, type, capacity_kg FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY batch_date DESC, type NULLS LAST, capacity_kg NULLS LAST) AS rn
    FROM (SELECT batch_date, vehicle_id, type, 
                 CAST(trunc(CASE WHEN regexp_full_match(trim(capacity_kg, E' \t\n\r'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      THEN TRY_CAST(trim(capacity_kg, E' \t\n\r') AS DOUBLE) END) AS BIGINT) AS capacity_kg
          FROM vehicle_feed WHERE vehicle_id IS NOT NULL) s) t
  WHERE rn = 1
),
stg_locations AS (
  SELECT location_id, city, zone, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY batch_date DESC, city NULLS LAST, zone NULLS LAST, latitude NULLS LAST, longitude NULLS LAST) AS rn
    FROM location_feed WHERE location_id IS NOT NULL) t
  WHERE rn = 1
),
dim_driver AS (SELECT driver_id, name, hire_date, region FROM stg_drivers),
dim_vehicle AS (SELECT vehicle_id, type AS vehicle_type, capacity_kg FROM stg_vehicles),
dim_location AS (SELECT location_id, city, zone, latitude, longitude FROM stg_locations),
dim_date AS (
  SELECT CAST(d AS DATE) AS date_day,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
    CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    CAST(dayofyear(d) AS INTEGER) AS day_of_year, isodow(d) <= 5 AS is_weekday
  FROM (SELECT min(delivery_day) AS lo, max(delivery_day) AS hi FROM stg_deliveries) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(least(b.hi, b.lo + 364) AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE b.lo IS NOT NULL
),
fact_delivery AS (
  SELECT d.delivery_id, dr.driver_id, v.vehicle_id, d.pickup_location_id, d.delivery_location_id,
    d.scheduled_pickup_time, d.actual_pickup_time, d.scheduled_delivery_time, d.actual_delivery_time,
    d.delivery_status, d.delivery_attempts, d.distance_km, d.delivery_duration_minutes, d.delay_minutes,
    d.is_late, d.distance_bucket, d.delivery_hour, d.delivery_day, d.delivery_week
  FROM stg_deliveries d
  LEFT JOIN dim_driver dr ON d.driver_id = dr.driver_id
  LEFT JOIN dim_vehicle v ON d.vehicle_id = v.vehicle_id
  LEFT JOIN dim_location pl ON d.pickup_location_id = pl.location_id
  LEFT JOIN dim_location dl ON d.delivery_location_id = dl.location_id
),
fact_delivery_event AS (
  SELECT e.event_id, e.delivery_id, e.event_timestamp, e.event_type, e.location_id, e.status
  FROM stg_delivery_events e LEFT JOIN fact_delivery f ON e.delivery_id = f.delivery_id
),
logistics_daily_metrics AS (
  SELECT delivery_day,
    count(*) AS total_deliveries,
    count(*) FILTER (WHERE delivery_status = 'DELIVERED') AS delivered_deliveries,
    count(*) FILTER (WHERE delivery_status = 'FAILED') AS failed_deliveries,
    count(*) FILTER (WHERE is_late) AS late_deliveries,
    CAST(round(CAST(100.0 * count(*) FILTER (WHERE is_late) / count(*) AS DECIMAL(28,8)), 2) AS DOUBLE) AS late_delivery_rate_pct,
    CAST(round(CAST(avg(delivery_duration_minutes) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_delivery_duration_minutes,
    CAST(round(CAST(avg(delay_minutes) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_delay_minutes,
    CAST(round(CAST(avg(delivery_attempts) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_delivery_attempts,
    CAST(round(CAST(avg(distance_km) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_distance_km
  FROM fact_delivery GROUP BY delivery_day
),
delivery_delay_summary AS (
  SELECT l.zone,
    count(*) AS total_deliveries,
    count(*) FILTER (WHERE f.is_late) AS late_deliveries,
    CAST(round(CAST(100.0 * count(*) FILTER (WHERE f.is_late) / count(*) AS DECIMAL(28,8)), 2) AS DOUBLE) AS late_delivery_rate_pct,
    CAST(round(CAST(avg(f.delay_minutes) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_delay_minutes,
    CAST(round(CAST(avg(f.delivery_duration_minutes) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_delivery_duration_minutes,
    CAST(round(CAST(avg(f.distance_km) AS DECIMAL(28,8)), 2) AS DOUBLE) AS avg_distance_km
  FROM fact_delivery f LEFT JOIN dim_location l ON f.delivery_location_id = l.location_id
  GROUP BY l.zone
)
