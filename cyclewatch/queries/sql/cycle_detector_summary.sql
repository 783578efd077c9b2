SELECT series_id, cycle_counter, count(*) AS n_events,
    arg_max(severity, list_position(['info', 'warn', 'critical'], severity)) AS overall_severity,
    string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS detectors_triggered,
    worst_model_score, shape_corr
FROM (SELECT * FROM reading_events UNION ALL SELECT * FROM cycle_events)
LEFT JOIN custom_model_verdicts USING (series_id, cycle_counter)
LEFT JOIN detect_shape USING (series_id, cycle_counter)
WHERE cycle_counter IS NOT NULL
GROUP BY ALL
