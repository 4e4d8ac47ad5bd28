-- The board without temperature and update time, critical then medium first.
SELECT vehicle_id, driver_name, route_name, alert_status, severity, alert_type,
       CAST(round(CAST(CAST(avg_speed_kmh AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg_speed,
       CAST(round(CAST(CAST(CAST(min_fuel_pct AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 20)), 1) AS FLOAT) AS fuel_pct
FROM fleet_alerts
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'MEDIUM' THEN 1 ELSE 2 END, vehicle_id
