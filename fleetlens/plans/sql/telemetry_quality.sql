-- Quality scorecard over the parsed bronze rows: rows checked and violations per rule.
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
, dimroutes AS (
    SELECT vehicle_id, list(route_id) FILTER (WHERE route_id IS NOT NULL) AS ids
    FROM vehicle_reference GROUP BY vehicle_id
), fenced AS (
    SELECT b.*, CASE WHEN b.lat IS NULL OR b.lon IS NULL OR r.route_id IS NULL THEN NULL
                     ELSE NOT (b.lat BETWEEN r.lat_min AND r.lat_max AND b.lon BETWEEN r.lon_min AND r.lon_max) END
                    AS outside_route
    FROM bronze b LEFT JOIN route_bounds r ON b.route_id = r.route_id
), normal_checks AS (
    SELECT f.speed_kmh > d.max_speed_kmh AS over_speed, f.outside_route
    FROM fenced f LEFT JOIN vehicle_reference d ON f.vehicle_id = d.vehicle_id
    WHERE f.alert_type = 'normal'
), breach_checks AS (
    SELECT CAST(b.speed_kmh AS DOUBLE) * 100 > CAST(d.max_speed_kmh AS DOUBLE) * 115 AS exceeds
    FROM bronze b JOIN vehicle_reference d ON b.vehicle_id = d.vehicle_id
    WHERE b.alert_type = 'speed_breach' AND b.speed_kmh IS NOT NULL AND d.max_speed_kmh IS NOT NULL
), readings AS (
    SELECT DISTINCT vehicle_id, event_time, kafka_partition, kafka_offset, odometer_km, fuel_pct, alert_type
    FROM bronze WHERE event_time IS NOT NULL
), seq AS (
    SELECT *,
           last_value(odometer_km IGNORE NULLS) OVER w AS prev_km,
           last_value(fuel_pct IGNORE NULLS) OVER w AS prev_fuel
    FROM readings
    WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time, kafka_partition, kafka_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT 'missing_field' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE vehicle_id IS NULL OR event_time IS NULL OR lat IS NULL OR lon IS NULL
                        OR speed_kmh IS NULL OR fuel_pct IS NULL OR engine_temp_c IS NULL
                        OR odometer_km IS NULL OR alert_type IS NULL OR route_id IS NULL) AS violations
FROM bronze
UNION ALL
SELECT 'fuel_out_of_range', count(*) FILTER (WHERE fuel_pct IS NOT NULL),
       count(*) FILTER (WHERE fuel_pct < 0 OR fuel_pct > 100)
FROM bronze
UNION ALL
SELECT 'route_mismatch', count(*), count(*) FILTER (WHERE NOT list_contains(d.ids, b.route_id))
FROM bronze b JOIN dimroutes d ON b.vehicle_id = d.vehicle_id
WHERE b.route_id IS NOT NULL
UNION ALL
SELECT 'false_speed_breach', (SELECT count(*) FROM bronze WHERE alert_type = 'speed_breach'
                              AND vehicle_id IN (SELECT vehicle_id FROM vehicle_reference)),
       count(*) FILTER (WHERE NOT exceeds) FROM breach_checks
UNION ALL
SELECT 'normal_rule_break', (SELECT count(*) FROM bronze WHERE alert_type = 'normal'),
       count(*) FILTER (WHERE coalesce(over_speed, false) OR coalesce(outside_route, false))
FROM normal_checks
UNION ALL
SELECT 'odometer_rollback', count(*) FILTER (WHERE odometer_km IS NOT NULL),
       count(*) FILTER (WHERE odometer_km < prev_km)
FROM seq
UNION ALL
SELECT 'fuel_rise', count(*) FILTER (WHERE alert_type = 'normal' AND fuel_pct IS NOT NULL),
       count(*) FILTER (WHERE alert_type = 'normal' AND fuel_pct > prev_fuel)
FROM seq
