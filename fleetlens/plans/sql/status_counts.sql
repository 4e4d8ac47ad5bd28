-- Per feed batch: rows, vehicles, and open and resolved batch winners.
WITH ranked AS (
    SELECT vehicle_id, ingestion_time, severity,
           count(*) OVER (PARTITION BY vehicle_id, ingestion_time) AS rows_in,
           row_number() OVER (PARTITION BY vehicle_id, ingestion_time
                              ORDER BY window_end DESC, route_id ASC NULLS LAST) AS rn
    FROM vehicle_window_stats
)
SELECT ingestion_time AS batch_time,
       CAST(sum(rows_in) AS BIGINT) AS input_rows,
       count(*) AS vehicles,
       count(*) FILTER (WHERE severity <> 'NORMAL') AS open_count,
       count(*) FILTER (WHERE NOT coalesce(severity <> 'NORMAL', false)) AS resolved_count
FROM ranked
WHERE rn = 1
GROUP BY ingestion_time
