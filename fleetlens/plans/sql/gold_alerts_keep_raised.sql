-- The alert table after folding the feed with the recency guard, keeping the first opening stamp while an
-- alert stays open: per vehicle and batch the winner, applied when not older than everything before it
-- (the stored row included); the opening stamp is the clock of the first applied update after the last
-- applied RESOLVED one, or the stored stamp when every applied update was OPEN over an OPEN stored row.
WITH f AS (
    SELECT *, CASE WHEN severity <> 'NORMAL' THEN 'OPEN' ELSE 'RESOLVED' END AS status
    FROM vehicle_window_stats
), w AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id, ingestion_time
                                     ORDER BY window_end DESC, route_id NULLS LAST) AS rn FROM f)
    WHERE rn = 1
), seq AS (
    SELECT w.*, s.window_end AS stored_end,
           max(w.window_end) OVER (PARTITION BY w.vehicle_id ORDER BY w.ingestion_time
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_max
    FROM w LEFT JOIN fleet_alerts s ON w.vehicle_id = s.vehicle_id
), applied AS (
    SELECT *,
           CASE WHEN greatest(earlier_max, stored_end) IS NULL THEN true
                ELSE window_end >= greatest(earlier_max, stored_end) END AS is_applied
    FROM seq
), marks AS (
    SELECT *, max(CASE WHEN is_applied AND status = 'RESOLVED' THEN ingestion_time END)
                  OVER (PARTITION BY vehicle_id) AS last_resolved
    FROM applied
), per AS (
    SELECT vehicle_id,
           arg_max(struct_pack(alert_type, severity, status, avg_speed_kmh, rated_max_speed, speed_pct_of_max,
                               avg_engine_temp_c, min_fuel_pct, anomaly_event_count, last_lat, last_lon,
                               window_start, window_end, ingestion_time), ingestion_time)
               FILTER (WHERE is_applied) AS fin,
           max(ingestion_time) FILTER (WHERE is_applied) AS final_clock,
           min(ingestion_time) FILTER (WHERE is_applied AND (last_resolved IS NULL OR ingestion_time > last_resolved))
               AS streak_start,
           max(last_resolved) AS last_resolved,
           arg_min(struct_pack(driver_name, route_name, home_depot), ingestion_time) AS first_row,
           min(ingestion_time) AS first_clock
    FROM marks
    GROUP BY vehicle_id
), c AS (
    SELECT vehicle_id, fin.alert_type, fin.severity, fin.status, fin.avg_speed_kmh, fin.rated_max_speed,
           fin.speed_pct_of_max, fin.avg_engine_temp_c, fin.min_fuel_pct, fin.anomaly_event_count,
           fin.last_lat, fin.last_lon, fin.window_start, fin.window_end, final_clock, streak_start, last_resolved,
           first_row.driver_name AS first_driver_name, first_row.route_name AS first_route_name,
           first_row.home_depot AS first_home_depot,
           sha256(vehicle_id || '|' || CAST(epoch_us(first_clock) AS VARCHAR)) AS h
    FROM per
)
SELECT CASE WHEN s.vehicle_id IS NOT NULL THEN s.alert_id ELSE substr(c.h, 1, 8) || '-' || substr(c.h, 9, 4) || '-' || substr(c.h, 13, 4) || '-' || substr(c.h, 17, 4) || '-' || substr(c.h, 21, 12) END AS alert_id,
       coalesce(s.vehicle_id, c.vehicle_id) AS vehicle_id,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.driver_name ELSE c.first_driver_name END AS driver_name,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.route_name ELSE c.first_route_name END AS route_name,
       CASE WHEN s.vehicle_id IS NOT NULL THEN s.home_depot ELSE c.first_home_depot END AS home_depot,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.alert_type ELSE s.alert_type END AS alert_type,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.severity ELSE s.severity END AS severity,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.status ELSE s.alert_status END AS alert_status,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.avg_speed_kmh ELSE s.avg_speed_kmh END AS avg_speed_kmh,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.rated_max_speed ELSE s.rated_max_speed END AS rated_max_speed,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.speed_pct_of_max ELSE s.speed_pct_of_max END AS speed_pct_of_max,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.avg_engine_temp_c ELSE s.avg_engine_temp_c END AS avg_engine_temp_c,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.min_fuel_pct ELSE s.min_fuel_pct END AS min_fuel_pct,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.anomaly_event_count ELSE s.anomaly_event_count END AS anomaly_event_count,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.last_lat ELSE s.last_lat END AS last_lat,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.last_lon ELSE s.last_lon END AS last_lon,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.window_start ELSE s.window_start END AS window_start,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.window_end ELSE s.window_end END AS window_end,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN
                CASE WHEN c.status = 'OPEN' THEN
                     CASE WHEN c.last_resolved IS NULL AND s.vehicle_id IS NOT NULL AND s.alert_status = 'OPEN'
                          THEN s.alert_raised_at ELSE c.streak_start END END
            ELSE s.alert_raised_at END AS alert_raised_at,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN c.final_clock ELSE s.last_updated_at END AS last_updated_at,
       CASE WHEN c.vehicle_id IS NOT NULL AND c.final_clock IS NOT NULL THEN (CASE WHEN c.status = 'RESOLVED' THEN c.final_clock END) ELSE s.resolved_at END AS resolved_at
FROM fleet_alerts s FULL OUTER JOIN c ON s.vehicle_id = c.vehicle_id
