WITH sides AS (
    SELECT *, coalesce(datetime < '2024-01-01', false) AS is_history FROM finite_readings
), measured AS MATERIALIZED (
    SELECT seq, series_id, is_history,
        cycle_counter IS NOT NULL
            AND coalesce(epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_cycle) <= 5e6, false) AS masked,
        if(cycle_counter IS NULL, NULL, avg(current) OVER one_cycle) AS baseline,
        coalesce(count(*) OVER recent >= 10 AND NOT masked
            AND (current - avg(current) OVER recent) / (stddev_samp(current) OVER recent + 1e-6) > 2.5
            AND (current - baseline) / nullif(baseline + 1e-6, 0) > 0.2, false) AS candidate,
        current - list_reduce(list(current) OVER (PARTITION BY series_id, is_history ORDER BY seq ROWS 500 PRECEDING),
                              lambda level, x: 0.9 * level + 0.1 * x) AS resid
    FROM sides
    WINDOW recent AS (PARTITION BY series_id, is_history ORDER BY seq ROWS 19 PRECEDING),
        one_cycle AS (PARTITION BY series_id, is_history, cycle_counter ORDER BY seq)
), learned AS (
    SELECT series_id, count(*) AS n_history, avg(resid) AS mean, stddev_pop(resid) AS std
    FROM measured
    WHERE is_history AND NOT masked
    GROUP BY series_id
), scored AS (
    SELECT *, -abs(resid - mean) / (std + 1e-6) AS model_score FROM measured LEFT JOIN learned USING (series_id)
), limits AS (
    SELECT series_id, quantile_cont(model_score, 0.01) AS score_limit
    FROM scored
    WHERE is_history AND NOT masked
    GROUP BY series_id
)
SELECT seq, series_id, candidate AND lag(candidate, 1, false) OVER (PARTITION BY series_id ORDER BY seq) AS spike_flag,
    resid, coalesce(n_history, 0) AS n_history, model_score, score_limit, model_score < score_limit - 1e-6 AS anomalous
FROM scored
LEFT JOIN limits USING (series_id)
WHERE NOT is_history
