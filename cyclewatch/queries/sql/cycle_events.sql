WITH flagged AS (
    SELECT series_id, cycle_counter, 'shape_deviation' AS anomaly_type, shape_severity AS severity,
        'corr=' AS label, shape_corr AS score
    FROM detect_shape
    UNION ALL
    SELECT series_id, cycle_counter, 'iforest', model_severity, 'worst_score=', worst_model_score
    FROM custom_model_verdicts
), starts AS (
    SELECT * FROM finite_readings QUALIFY seq = min(seq) OVER (PARTITION BY series_id, cycle_counter)
)
SELECT series_id, seq, datetime, datetime::DATE AS date, NULL::VARCHAR AS machine_id, cycle_counter,
    NULL::BIGINT AS segment_id, anomaly_type, severity, NULL::DOUBLE AS persistence_sec,
    label || printf('%.3f', if(score = 0, 0, score)) AS notes, severity AS log_level
FROM flagged
JOIN starts USING (series_id, cycle_counter)
WHERE severity IS NOT NULL
