-- Window rows per last label and severity, largest first.
SELECT alert_type, severity, count(*) AS count
FROM vehicle_window_stats
GROUP BY alert_type, severity
ORDER BY count DESC, alert_type NULLS LAST, severity NULLS LAST
