-- vehicle_ids with more than one dimension row and their distinct routes.
SELECT vehicle_id, count(*) AS row_count,
       list_sort(list_distinct(list(route_id) FILTER (WHERE route_id IS NOT NULL))) AS route_ids
FROM vehicle_reference
GROUP BY vehicle_id
HAVING count(*) > 1
