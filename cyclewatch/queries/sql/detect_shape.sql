WITH scored AS (
    SELECT series_id, cycle_counter,
        if(min(y) = max(y) OR min(template) = max(template), 0,
           covar_pop(y, template) / ((stddev_samp(y) + 1e-6) * (stddev_samp(template) + 1e-6))) AS shape_corr
    FROM normalize_cycles
    JOIN shape_templates USING (series_id, cycle_counter, pos)
    GROUP BY series_id, cycle_counter
)
SELECT *,
    quantile_cont(shape_corr, 0.05) OVER (PARTITION BY series_id) AS p05,
    quantile_cont(shape_corr, 0.10) OVER (PARTITION BY series_id) AS p10,
    CASE WHEN shape_corr <= p05 THEN 'critical' WHEN shape_corr <= p10 THEN 'warn' END AS shape_severity
FROM scored
