-- (vehicle, window) pairs on more than one route, null counting as a route.
SELECT vehicle_id, window_start,
       CAST(count(DISTINCT route_id) + max(CASE WHEN route_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS route_count,
       list_sort(list_distinct(list(route_id) FILTER (WHERE route_id IS NOT NULL))) AS route_ids
FROM vehicle_window_stats
GROUP BY vehicle_id, window_start
HAVING count(DISTINCT route_id) + max(CASE WHEN route_id IS NULL THEN 1 ELSE 0 END) > 1
