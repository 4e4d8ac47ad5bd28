-- Each vehicle's newest one-minute window of the parsed bronze rows, enriched and ordered by severity.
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
, w AS (
    SELECT vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
           avg(speed_kmh) AS avg_speed_kmh, avg(engine_temp_c) AS avg_engine_temp_c, min(fuel_pct) AS min_fuel_pct,
           arg_max(struct_pack(alert_type := alert_type, severity := severity),
                   struct_pack(t := event_time, p := kafka_partition, o := kafka_offset)) AS last
    FROM bronze
    WHERE event_time IS NOT NULL
    GROUP BY vehicle_id, route_id, time_bucket(INTERVAL 1 MINUTE, event_time)
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY window_start DESC, route_id NULLS LAST) AS rn
        FROM w)
    WHERE rn = 1
)
SELECT l.vehicle_id, d.driver_name, d.route_name,
       CASE WHEN l.last.severity <> 'NORMAL' THEN 'OPEN' ELSE 'RESOLVED' END AS alert_status,
       l.last.severity AS severity, l.last.alert_type AS alert_type,
       CAST(round(CAST(CAST(l.avg_speed_kmh AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg_speed,
       CAST(round(CAST(CAST(l.avg_engine_temp_c AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS engine_temp,
       CAST(round(CAST(CAST(CAST(l.min_fuel_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 1) AS FLOAT) AS fuel_pct
FROM latest l LEFT JOIN vehicle_reference d ON l.vehicle_id = d.vehicle_id
ORDER BY CASE l.last.severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
         l.vehicle_id
