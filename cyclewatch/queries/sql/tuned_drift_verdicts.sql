SELECT series_id, cycle_counter,
    (model_severity IS NOT NULL)::INT + (shape_severity IS NOT NULL)::INT + spike_any::INT AS strong_votes,
    drift_any_raw, drift_any_tuned, fused_severity,
    CASE strong_votes WHEN 0 THEN 'info' WHEN 1 THEN if(drift_any_tuned, 'warn', 'info') ELSE 'critical' END
        AS tuned_severity,
    tuned_severity <> fused_severity AS changed
FROM custom_model_verdicts
JOIN drift_tuning USING (series_id, cycle_counter)
