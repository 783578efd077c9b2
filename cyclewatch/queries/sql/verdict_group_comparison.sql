SELECT series_id, fused_severity, count(*) AS n_cycles, avg(length) AS avg_length, avg(mean) AS avg_mean,
    avg(std) AS avg_std, avg(max) AS avg_max, max(max) AS peak_current
FROM custom_model_verdicts
JOIN cycle_diagnostics USING (series_id, cycle_counter)
GROUP BY ALL
