-- Routes ranked by the total risk weight of their vehicles' alerts.
WITH per AS (
    SELECT route_name,
           CAST(sum(CASE severity WHEN 'CRITICAL' THEN 4 WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2
                                  WHEN 'LOW' THEN 1 ELSE 0 END) AS BIGINT) AS total_risk,
           count(*) AS vehicles,
           count(*) FILTER (WHERE alert_status = 'OPEN') AS open_alerts
    FROM fleet_alerts
    GROUP BY route_name
)
SELECT route_name, total_risk, vehicles, open_alerts,
       CAST(dense_rank() OVER (ORDER BY total_risk DESC) AS INTEGER) AS risk_rank
FROM per
ORDER BY risk_rank, route_name NULLS LAST
