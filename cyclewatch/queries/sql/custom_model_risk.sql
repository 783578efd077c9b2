WITH weighted AS (
    SELECT seq, series_id, spike_flag, drift_flag, shape_severity AS shape_sev, score AS model_score,
        (CASE severity WHEN 'critical' THEN 1 WHEN 'warn' THEN 0.5 ELSE 0 END)::DOUBLE AS model_weight,
        if(spike_flag, 1, 0.3 * drift_flag::DOUBLE + 0.1 * model_weight
            + 0.2 * CASE shape_severity WHEN 'critical' THEN 1 WHEN 'warn' THEN 0.5 ELSE 0 END) AS risk
    FROM flagged_readings
    LEFT JOIN detect_shape USING (series_id, cycle_counter)
    LEFT JOIN custom_model_scores USING (series_id, cycle_segment_id)
)
SELECT *, if(count(*) OVER recent >= 5, avg(risk) OVER recent, NULL) AS risk_smoothed
FROM weighted
WINDOW recent AS (PARTITION BY series_id ORDER BY seq ROWS 9 PRECEDING)
