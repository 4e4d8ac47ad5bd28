-- Windows per speed bucket since 2025-03-04 11:00 UTC; a null percentage lands in the breach bucket.
WITH b AS (
    SELECT CASE WHEN speed_pct_of_max < 60 THEN '0-60%'
                WHEN speed_pct_of_max < 80 THEN '60-80%'
                WHEN speed_pct_of_max < 100 THEN '80-100%'
                WHEN speed_pct_of_max < 115 THEN '100-115%'
                ELSE '115%+ BREACH' END AS speed_bucket,
           CAST(CASE WHEN speed_pct_of_max < 60 THEN 1
                     WHEN speed_pct_of_max < 80 THEN 2
                     WHEN speed_pct_of_max < 100 THEN 3
                     WHEN speed_pct_of_max < 115 THEN 4
                     ELSE 5 END AS INTEGER) AS bucket_order
    FROM vehicle_window_stats
    WHERE window_start >= TIMESTAMPTZ '2025-03-04 11:00:00+00'
)
SELECT speed_bucket, bucket_order, count(*) AS window_count
FROM b
GROUP BY speed_bucket, bucket_order
ORDER BY speed_bucket
