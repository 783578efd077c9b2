SELECT (row_number() OVER (ORDER BY worst_model_score, series_id, cycle_counter))::INT AS report_rank,
    series_id, cycle_counter, worst_model_score, model_severity, shape_severity, spike_any,
    printf('Critical anomaly detected (worst score=%.3f)', if(worst_model_score = 0, 0, worst_model_score)) AS notes
FROM custom_model_verdicts
WHERE fused_severity = 'critical'
QUALIFY report_rank <= 20
