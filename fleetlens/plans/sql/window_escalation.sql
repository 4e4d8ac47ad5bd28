-- Two-level escalation of every window from its worst readings.
SELECT vehicle_id, route_id, window_start, window_end,
       CASE WHEN max_engine_temp_c > 110 THEN 'CRITICAL'
            WHEN max_engine_temp_c > 95
              OR min_fuel_pct < 15
              OR CAST(max_speed_kmh AS DOUBLE) * 100 > CAST(rated_max_speed AS DOUBLE) * 115
              OR anomaly_event_count >= 3 THEN 'WARNING'
            ELSE 'NORMAL' END AS escalation_level,
       CASE WHEN anomaly_event_count >= 3 THEN 'multi_anomaly' ELSE alert_type END AS escalation_type
FROM vehicle_window_stats
