-- The ten open alerts with the highest risk weight, then anomaly count.
WITH w AS (
    SELECT *, CAST(CASE severity WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2
                                 WHEN 'LOW' THEN 1 ELSE 0 END AS INTEGER) AS risk_weight
    FROM fleet_alerts
    WHERE alert_status = 'OPEN'
)
SELECT CAST(row_number() OVER (ORDER BY risk_weight DESC, anomaly_event_count DESC NULLS LAST, vehicle_id)
            AS INTEGER) AS rank,
       vehicle_id, driver_name, route_name, severity, alert_type, risk_weight, anomaly_event_count
FROM w
ORDER BY rank
LIMIT 10
