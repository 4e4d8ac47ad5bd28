-- Change feed between the alert table before the run and after the guarded upsert (see gold_alerts.sql).
WITH f AS (
    SELECT *, CASE WHEN severity <> 'NORMAL' THEN 'OPEN' ELSE 'RESOLVED' END AS status
    FROM vehicle_window_stats
), final AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY window_end DESC, ingestion_time DESC, route_id NULLS LAST) AS rn FROM f)
    WHERE rn = 1
), first AS (
    SELECT vehicle_id, driver_name AS first_driver_name, route_name AS first_route_name,
           home_depot AS first_home_depot, ingestion_time AS first_clock
    FROM (SELECT *, row_number() OVER (PARTITION BY vehicle_id
                                       ORDER BY ingestion_time, window_end DESC, route_id NULLS LAST) AS rn
          FROM f)
    WHERE rn = 1
), c AS (
    SELECT final.*, first.first_driver_name, first.first_route_name, first.first_home_depot,
           sha256(final.vehicle_id || '|' || CAST(epoch_us(first.first_clock) AS VARCHAR)) AS h
    FROM final JOIN first USING (vehicle_id)
), after AS (
SELECT CASE WHEN s.vehicle_id IS NOT NULL THEN s.alert_id ELSE substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS alert_id,
       coalesce(s.vehicle_id, c.vehicle_id) AS vehicle_id,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.driver_name ELSE c.first_driver_name END AS driver_name,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.route_name ELSE c.first_route_name END AS route_name,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.home_depot ELSE c.first_home_depot END AS home_depot,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.alert_type ELSE s.alert_type END AS alert_type,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.severity ELSE s.severity END AS severity,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.status ELSE s.alert_status END AS alert_status,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.avg_speed_kmh ELSE s.avg_speed_kmh END AS avg_speed_kmh,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.rated_max_speed ELSE s.rated_max_speed END AS rated_max_speed,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.speed_pct_of_max ELSE s.speed_pct_of_max END AS speed_pct_of_max,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.avg_engine_temp_c ELSE s.avg_engine_temp_c END AS avg_engine_temp_c,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.min_fuel_pct ELSE s.min_fuel_pct END AS min_fuel_pct,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.anomaly_event_count ELSE s.anomaly_event_count END AS anomaly_event_count,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.last_lat ELSE s.last_lat END AS last_lat,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.last_lon ELSE s.last_lon END AS last_lon,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.window_start ELSE s.window_start END AS window_start,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.window_end ELSE s.window_end END AS window_end,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN (CASE WHEN c.status = 'OPEN' THEN c.ingestion_time END) ELSE s.alert_raised_at END AS alert_raised_at,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN c.ingestion_time ELSE s.last_updated_at END AS last_updated_at,
       CASE WHEN c.vehicle_id IS NOT NULL AND (s.vehicle_id IS NULL OR c.window_end >= s.window_end) THEN (CASE WHEN c.status = 'RESOLVED' THEN c.ingestion_time END) ELSE s.resolved_at END AS resolved_at
FROM fleet_alerts s FULL OUTER JOIN c ON s.vehicle_id = c.vehicle_id
), pairs AS (
    SELECT b.vehicle_id AS b_key, a.vehicle_id AS a_key,
           (b.alert_id IS NOT DISTINCT FROM a.alert_id
      AND b.vehicle_id IS NOT DISTINCT FROM a.vehicle_id
      AND b.driver_name IS NOT DISTINCT FROM a.driver_name
      AND b.route_name IS NOT DISTINCT FROM a.route_name
      AND b.home_depot IS NOT DISTINCT FROM a.home_depot
      AND b.alert_type IS NOT DISTINCT FROM a.alert_type
      AND b.severity IS NOT DISTINCT FROM a.severity
      AND b.alert_status IS NOT DISTINCT FROM a.alert_status
      AND b.avg_speed_kmh IS NOT DISTINCT FROM a.avg_speed_kmh
      AND b.rated_max_speed IS NOT DISTINCT FROM a.rated_max_speed
      AND b.speed_pct_of_max IS NOT DISTINCT FROM a.speed_pct_of_max
      AND b.avg_engine_temp_c IS NOT DISTINCT FROM a.avg_engine_temp_c
      AND b.min_fuel_pct IS NOT DISTINCT FROM a.min_fuel_pct
      AND b.anomaly_event_count IS NOT DISTINCT FROM a.anomaly_event_count
      AND b.last_lat IS NOT DISTINCT FROM a.last_lat
      AND b.last_lon IS NOT DISTINCT FROM a.last_lon
      AND b.window_start IS NOT DISTINCT FROM a.window_start
      AND b.window_end IS NOT DISTINCT FROM a.window_end
      AND b.alert_raised_at IS NOT DISTINCT FROM a.alert_raised_at
      AND b.last_updated_at IS NOT DISTINCT FROM a.last_updated_at
      AND b.resolved_at IS NOT DISTINCT FROM a.resolved_at) AS same_row,
           b.alert_id AS b_alert_id, b.vehicle_id AS b_vehicle_id, b.driver_name AS b_driver_name, b.route_name AS b_route_name, b.home_depot AS b_home_depot, b.alert_type AS b_alert_type, b.severity AS b_severity, b.alert_status AS b_alert_status, b.avg_speed_kmh AS b_avg_speed_kmh, b.rated_max_speed AS b_rated_max_speed, b.speed_pct_of_max AS b_speed_pct_of_max, b.avg_engine_temp_c AS b_avg_engine_temp_c, b.min_fuel_pct AS b_min_fuel_pct, b.anomaly_event_count AS b_anomaly_event_count, b.last_lat AS b_last_lat, b.last_lon AS b_last_lon, b.window_start AS b_window_start, b.window_end AS b_window_end, b.alert_raised_at AS b_alert_raised_at, b.last_updated_at AS b_last_updated_at, b.resolved_at AS b_resolved_at,
           a.alert_id AS a_alert_id, a.vehicle_id AS a_vehicle_id, a.driver_name AS a_driver_name, a.route_name AS a_route_name, a.home_depot AS a_home_depot, a.alert_type AS a_alert_type, a.severity AS a_severity, a.alert_status AS a_alert_status, a.avg_speed_kmh AS a_avg_speed_kmh, a.rated_max_speed AS a_rated_max_speed, a.speed_pct_of_max AS a_speed_pct_of_max, a.avg_engine_temp_c AS a_avg_engine_temp_c, a.min_fuel_pct AS a_min_fuel_pct, a.anomaly_event_count AS a_anomaly_event_count, a.last_lat AS a_last_lat, a.last_lon AS a_last_lon, a.window_start AS a_window_start, a.window_end AS a_window_end, a.alert_raised_at AS a_alert_raised_at, a.last_updated_at AS a_last_updated_at, a.resolved_at AS a_resolved_at
    FROM fleet_alerts b FULL OUTER JOIN after a ON b.vehicle_id = a.vehicle_id
)
SELECT 'insert' AS change_type, a_alert_id AS alert_id, a_vehicle_id AS vehicle_id, a_driver_name AS driver_name, a_route_name AS route_name, a_home_depot AS home_depot, a_alert_type AS alert_type, a_severity AS severity, a_alert_status AS alert_status, a_avg_speed_kmh AS avg_speed_kmh, a_rated_max_speed AS rated_max_speed, a_speed_pct_of_max AS speed_pct_of_max, a_avg_engine_temp_c AS avg_engine_temp_c, a_min_fuel_pct AS min_fuel_pct, a_anomaly_event_count AS anomaly_event_count, a_last_lat AS last_lat, a_last_lon AS last_lon, a_window_start AS window_start, a_window_end AS window_end, a_alert_raised_at AS alert_raised_at, a_last_updated_at AS last_updated_at, a_resolved_at AS resolved_at FROM pairs WHERE b_key IS NULL
UNION ALL
SELECT 'delete', b_alert_id, b_vehicle_id, b_driver_name, b_route_name, b_home_depot, b_alert_type, b_severity, b_alert_status, b_avg_speed_kmh, b_rated_max_speed, b_speed_pct_of_max, b_avg_engine_temp_c, b_min_fuel_pct, b_anomaly_event_count, b_last_lat, b_last_lon, b_window_start, b_window_end, b_alert_raised_at, b_last_updated_at, b_resolved_at FROM pairs WHERE a_key IS NULL
UNION ALL
SELECT 'update_preimage', b_alert_id, b_vehicle_id, b_driver_name, b_route_name, b_home_depot, b_alert_type, b_severity, b_alert_status, b_avg_speed_kmh, b_rated_max_speed, b_speed_pct_of_max, b_avg_engine_temp_c, b_min_fuel_pct, b_anomaly_event_count, b_last_lat, b_last_lon, b_window_start, b_window_end, b_alert_raised_at, b_last_updated_at, b_resolved_at FROM pairs
WHERE b_key IS NOT NULL AND a_key IS NOT NULL AND NOT same_row
UNION ALL
SELECT 'update_postimage', a_alert_id, a_vehicle_id, a_driver_name, a_route_name, a_home_depot, a_alert_type, a_severity, a_alert_status, a_avg_speed_kmh, a_rated_max_speed, a_speed_pct_of_max, a_avg_engine_temp_c, a_min_fuel_pct, a_anomaly_event_count, a_last_lat, a_last_lon, a_window_start, a_window_end, a_alert_raised_at, a_last_updated_at, a_resolved_at FROM pairs
WHERE b_key IS NOT NULL AND a_key IS NOT NULL AND NOT same_row
