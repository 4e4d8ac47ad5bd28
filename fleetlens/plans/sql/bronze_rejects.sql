-- Broker messages the ingest drops, with the reason.
SELECT "partition", "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN NOT json_valid(decode(value)) OR json_type(decode(value)) <> 'OBJECT' THEN 'malformed'
            ELSE 'missing_vehicle_id' END AS reason,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS raw_value
FROM telemetry_messages
WHERE value IS NULL
   OR NOT json_valid(decode(value))
   OR json_type(decode(value)) <> 'OBJECT'
   OR json_type(decode(value), '$.vehicle_id') IS DISTINCT FROM 'VARCHAR'
