SELECT CASE grouping(anomaly_type, severity) WHEN 1 THEN 'type' WHEN 2 THEN 'severity' ELSE 'total' END AS dimension,
    coalesce(anomaly_type, severity) AS value, count(*) AS n_events
FROM (SELECT * FROM reading_events UNION ALL SELECT * FROM cycle_events)
GROUP BY GROUPING SETS ((anomaly_type), (severity), ())
