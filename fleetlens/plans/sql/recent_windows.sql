-- The ten newest window rows of the feed.
SELECT vehicle_id, driver_name, window_start, window_end,
       CAST(round(CAST(CAST(avg_speed_kmh AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS avg_speed,
       alert_type, severity, event_count
FROM vehicle_window_stats
ORDER BY window_start DESC, vehicle_id, route_id NULLS LAST
LIMIT 10
