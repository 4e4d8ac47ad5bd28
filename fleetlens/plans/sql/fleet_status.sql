-- Status per vehicle with rounded metrics, rated speed and last position.
SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
       CAST(round(CAST(CAST(avg_speed_kmh AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg_speed_kmh,
       rated_max_speed AS rated_max_kmh,
       CAST(round(CAST(CAST(speed_pct_of_max AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS speed_pct,
       CAST(round(CAST(CAST(avg_engine_temp_c AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS engine_temp_c,
       CAST(round(CAST(CAST(CAST(min_fuel_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 1) AS FLOAT) AS fuel_pct,
       last_lat, last_lon, alert_raised_at, last_updated_at
FROM fleet_alerts
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 WHEN 'LOW' THEN 3 ELSE 4 END,
         alert_raised_at DESC NULLS LAST, vehicle_id
