-- Clean-window share per route since 2025-03-04 11:00 UTC (one hour before the report clock).
SELECT route_name,
       count(*) AS total_windows,
       count(*) FILTER (WHERE anomaly_event_count > 0) AS anomaly_windows,
       CAST(round(CAST(CAST(100.0::DOUBLE * count(*) FILTER (WHERE anomaly_event_count = 0) / count(*)
                            AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS sla_pct
FROM vehicle_window_stats
WHERE window_start >= TIMESTAMPTZ '2025-03-04 11:00:00+00'
GROUP BY route_name
