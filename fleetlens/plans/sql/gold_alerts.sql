-- The alert table after folding the feed's batches with the recency guard, in closed form: each vehicle's
-- last applied winner is its row newest by window_end, then by batch, then smallest route_id.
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
)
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
