-- Vehicles whose lowest fuel reading is below 15 percent, lowest first.
SELECT vehicle_id, driver_name, route_name, home_depot, min_fuel_pct, alert_status, severity
FROM fleet_alerts
WHERE min_fuel_pct < 15
ORDER BY min_fuel_pct, vehicle_id
