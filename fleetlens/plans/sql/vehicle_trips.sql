-- Trips: runs of a vehicle's parsed readings on one known route with no gap above 20 minutes.
WITH raw AS (
    SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_enqueue_time,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN CAST(decode(value) AS JSON) END AS j
    FROM telemetry_messages
), typed AS (
    SELECT CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
           CASE WHEN json_type(j, '$.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.lat') AS DOUBLE) END AS lat,
           CASE WHEN json_type(j, '$.lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.lon') AS DOUBLE) END AS lon,
           CASE WHEN json_type(j, '$.speed_kmh') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.speed_kmh') AS FLOAT) END AS speed_kmh,
           CASE WHEN json_type(j, '$.fuel_pct') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.fuel_pct') AS FLOAT) END AS fuel_pct,
           CASE WHEN json_type(j, '$.engine_temp_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.engine_temp_c') AS FLOAT) END AS engine_temp_c,
           CASE WHEN json_type(j, '$.odometer_km') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract_string(j, '$.odometer_km') AS FLOAT) END AS odometer_km,
           CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS alert_type,
           CASE WHEN json_type(j, '$.route_id') = 'VARCHAR' THEN json_extract_string(j, '$.route_id') END AS route_id,
           kafka_partition, kafka_offset, kafka_enqueue_time,
           CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                                       '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS event_time
    FROM raw
), bronze AS (
    SELECT *,
           CASE alert_type WHEN 'engine_overheat' THEN 'CRITICAL'
                           WHEN 'fuel_critical' THEN 'HIGH' WHEN 'engine_vibration' THEN 'HIGH'
                           WHEN 'battery_failure' THEN 'HIGH'
                           WHEN 'speed_breach' THEN 'MEDIUM' WHEN 'harsh_braking' THEN 'MEDIUM'
                           WHEN 'route_deviation' THEN 'MEDIUM'
                           WHEN 'gps_signal_loss' THEN 'LOW'
                           ELSE 'NORMAL' END AS severity
    FROM typed
    WHERE vehicle_id IS NOT NULL
)
, r AS (
    SELECT DISTINCT upper(trim(vehicle_id)) AS vehicle_id, route_id, event_time, kafka_partition, kafka_offset, odometer_km
    FROM bronze
    WHERE event_time IS NOT NULL
      AND route_id IN (SELECT route_id FROM vehicle_reference WHERE route_id IS NOT NULL
                       UNION SELECT route_id FROM route_bounds)
), g AS (
    SELECT *, lag(event_time) OVER w AS prev_time, lag(route_id) OVER w AS prev_route
    FROM r
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset)
), m AS (
    SELECT *, CASE WHEN prev_time IS NULL OR route_id <> prev_route
                     OR (epoch_us(event_time) - epoch_us(prev_time)) / 1000000.0 > 1200.0
                   THEN event_time END AS start_mark
    FROM g
), t AS (
    SELECT *, max(start_mark) OVER (PARTITION BY vehicle_id
                                    ORDER BY event_time, kafka_partition, kafka_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_start
    FROM m
)
SELECT vehicle_id, route_id, trip_start, max(event_time) AS last_reading, count(*) AS readings,
       CAST(round(CAST(CAST((epoch_us(max(event_time)) - epoch_us(trip_start)) / 60000000.0 AS VARCHAR)
                       AS DECIMAL(38, 20)), 3) AS DOUBLE) AS duration_min,
       CAST(arg_max(odometer_km, struct_pack(a := event_time, b := kafka_partition, c := kafka_offset))
                FILTER (WHERE odometer_km IS NOT NULL)
            - arg_min(odometer_km, struct_pack(a := event_time, b := kafka_partition, c := kafka_offset))
                FILTER (WHERE odometer_km IS NOT NULL) AS DOUBLE) AS distance_km
FROM t
GROUP BY vehicle_id, route_id, trip_start
