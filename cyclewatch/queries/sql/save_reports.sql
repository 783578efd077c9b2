WITH saved AS (
    SELECT series_id, 'event_log' AS report, cycle_counter, severity FROM reading_events
    UNION ALL
    SELECT series_id, 'event_log', cycle_counter, severity FROM cycle_events
    UNION ALL
    SELECT series_id, 'cycle_summary', cycle_counter, fused_severity FROM custom_model_verdicts
    UNION ALL
    SELECT series_id, 'anomaly_report', cycle_counter, fused_severity
    FROM custom_model_verdicts
    WHERE fused_severity = 'critical'
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY worst_model_score, cycle_counter) <= 20
)
SELECT series_id, report, count(severity) AS n_rows, count(DISTINCT cycle_counter) AS n_cycles,
    count(*) FILTER (severity = 'critical') AS n_critical
FROM (SELECT DISTINCT series_id, unnest(['event_log', 'cycle_summary', 'anomaly_report']) AS report FROM readings)
LEFT JOIN saved USING (series_id, report)
GROUP BY ALL
