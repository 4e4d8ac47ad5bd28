-- Feed rows older than the vehicle's newest window of an earlier batch.
WITH per AS (
    SELECT vehicle_id, ingestion_time, max(window_end) AS batch_max
    FROM vehicle_window_stats
    GROUP BY vehicle_id, ingestion_time
), prior AS (
    SELECT vehicle_id, ingestion_time,
           max(batch_max) OVER (PARTITION BY vehicle_id ORDER BY ingestion_time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM per
)
SELECT f.vehicle_id, f.route_id, f.window_end, f.ingestion_time, p.newest_before,
       CAST(floor((epoch_us(p.newest_before) - epoch_us(f.window_end)) / 60000000.0) AS BIGINT) AS minutes_behind
FROM vehicle_window_stats f
JOIN prior p ON f.vehicle_id = p.vehicle_id AND f.ingestion_time = p.ingestion_time
WHERE f.window_end < p.newest_before
