-- Per vehicle: the escalation of its latest window, the worst level and the level counts.
WITH e AS (
    SELECT vehicle_id, route_id, window_end,
           CASE WHEN max_engine_temp_c > 110 THEN 2
                WHEN max_engine_temp_c > 95
                  OR min_fuel_pct < 15
                  OR CAST(max_speed_kmh AS DOUBLE) * 100 > CAST(rated_max_speed AS DOUBLE) * 115
                  OR anomaly_event_count >= 3 THEN 1
                ELSE 0 END AS lvl
    FROM vehicle_window_stats
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                 ORDER BY window_end DESC, route_id ASC NULLS LAST, lvl DESC) AS rn
    FROM e
)
SELECT vehicle_id,
       max(window_end) AS latest_window_end,
       max(CASE WHEN rn = 1 THEN CASE lvl WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'NORMAL' END END)
           AS latest_level,
       CASE max(lvl) WHEN 2 THEN 'CRITICAL' WHEN 1 THEN 'WARNING' ELSE 'NORMAL' END AS worst_level,
       count(*) FILTER (WHERE lvl = 2) AS critical_windows,
       count(*) FILTER (WHERE lvl = 1) AS warning_windows
FROM ranked
GROUP BY vehicle_id
