-- Five stored columns, critical and high first.
SELECT vehicle_id, driver_name, severity, alert_type, alert_status
FROM fleet_alerts
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 ELSE 2 END, vehicle_id
