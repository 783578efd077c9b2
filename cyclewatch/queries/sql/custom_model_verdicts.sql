WITH summary AS (
    SELECT series_id, cycle_counter, min(score) AS worst_model_score, avg(score) AS mean_model_score,
        stddev_samp(score) AS std_model_score, count(severity) / count(*) AS frac_anomalous_segments,
        min(severity) AS model_severity
    FROM custom_model_scores
    GROUP BY ALL
), flags AS (
    SELECT series_id, cycle_counter, bool_or(spike_flag) AS spike_any, bool_or(drift_flag) AS drift_any_raw
    FROM flagged_readings
    GROUP BY ALL
)
SELECT summary.*, shape_severity, spike_any, drift_any_raw,
    CASE (model_severity IS NOT NULL)::INT + (shape_severity IS NOT NULL)::INT + spike_any::INT
        WHEN 0 THEN 'info' WHEN 1 THEN if(drift_any_raw, 'warn', 'info') ELSE 'critical' END AS fused_severity
FROM summary
JOIN flags USING (series_id, cycle_counter)
LEFT JOIN detect_shape USING (series_id, cycle_counter)
