SELECT series_id, date_trunc('hour', datetime) AS hour_start, count(DISTINCT notice_id) AS n_alerts,
    least(n_alerts, 5) AS n_sent, n_alerts - n_sent AS n_held, n_held > 0 AS over_budget,
    min(severity) AS worst_severity
FROM detector_notices
WHERE severity IN ('warn', 'critical') AND series_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY series_id, hour_start
