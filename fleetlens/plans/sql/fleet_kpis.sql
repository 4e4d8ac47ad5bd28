-- Fleet size, open and critical alerts, and the resolved share in percent.
SELECT count(*) AS fleet_size,
       count(*) FILTER (WHERE alert_status = 'OPEN') AS open_alerts,
       count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alerts,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE 100.0::DOUBLE * count(*) FILTER (WHERE alert_status = 'RESOLVED') / count(*) END AS health_score
FROM fleet_alerts
