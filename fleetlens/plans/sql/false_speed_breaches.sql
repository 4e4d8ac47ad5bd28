-- Bronze rows parsed from the broker messages by the ingest rules, then speed_breach events not above 115 percent of rated speed.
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
SELECT b.vehicle_id, b.event_time, b.kafka_partition, b.kafka_offset, b.speed_kmh,
       d.max_speed_kmh AS rated_max_speed
FROM bronze b JOIN vehicle_reference d ON b.vehicle_id = d.vehicle_id
WHERE b.alert_type = 'speed_breach' AND b.speed_kmh IS NOT NULL AND d.max_speed_kmh IS NOT NULL
  AND NOT (CAST(b.speed_kmh AS DOUBLE) * 100 > CAST(d.max_speed_kmh AS DOUBLE) * 115)
