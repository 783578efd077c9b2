SELECT series_id, count(*) AS n_cycles, avg(shape_corr) AS mean, stddev_samp(shape_corr) AS std,
    min(shape_corr) AS min, quantile_cont(shape_corr, 0.05) AS p05, quantile_cont(shape_corr, 0.1) AS p10,
    quantile_cont(shape_corr, 0.25) AS p25, quantile_cont(shape_corr, 0.5) AS p50,
    quantile_cont(shape_corr, 0.75) AS p75, max(shape_corr) AS max,
    count(*) FILTER (shape_severity = 'warn') AS n_warn,
    count(*) FILTER (shape_severity = 'critical') AS n_critical
FROM detect_shape
GROUP BY series_id
