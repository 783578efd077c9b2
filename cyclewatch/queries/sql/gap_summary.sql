SELECT series_id, count(gap) AS n_gaps, avg(gap) AS mean, stddev_samp(gap) AS std, min(gap) AS min,
    quantile_cont(gap, 0.5) AS p50, quantile_cont(gap, 0.75) AS p75, quantile_cont(gap, 0.9) AS p90,
    quantile_cont(gap, 0.95) AS p95, quantile_cont(gap, 0.99) AS p99, max(gap) AS max
FROM raw_gaps
GROUP BY series_id
