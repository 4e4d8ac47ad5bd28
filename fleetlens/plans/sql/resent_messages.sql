-- Payloads held at more than one distinct offset of a partition.
WITH d AS (SELECT DISTINCT "partition", value, "offset" FROM telemetry_messages WHERE value IS NOT NULL)
SELECT "partition", min("offset") AS first_offset, count(*) AS copies, list_sort(list("offset")) AS offsets
FROM d
GROUP BY "partition", value
HAVING count(*) > 1
