SELECT series_id, measure, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (
    SELECT series_id, unnest(['risk', 'risk_smoothed']) AS measure, unnest([risk, risk_smoothed]) AS x
    FROM custom_model_risk
)
GROUP BY ALL
