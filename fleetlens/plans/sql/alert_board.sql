-- Every vehicle's current alert with metrics rounded half up on their decimal text.
SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
       CAST(round(CAST(CAST(avg_speed_kmh AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg_speed,
       CAST(round(CAST(CAST(avg_engine_temp_c AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS engine_temp,
       CAST(round(CAST(CAST(CAST(min_fuel_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 1) AS FLOAT) AS fuel_pct,
       last_updated_at
FROM fleet_alerts
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
         vehicle_id
