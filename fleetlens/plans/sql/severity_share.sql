-- Vehicles and percentage per severity.
SELECT severity, count(*) AS vehicles,
       100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM fleet_alerts
GROUP BY severity
