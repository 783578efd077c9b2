WITH scored AS (
    SELECT series_id, cycle_segment_id, cycle_counter,
        round(-sqrt(mean ** 2 + std ** 2 + rise_time ** 2 + skew ** 2 + kurtosis ** 2 + fft_energy ** 2
                    + duration_sec ** 2 + max ** 2), 8) AS score
    FROM model_inputs
    JOIN (SELECT series_id, cycle_segment_id, cycle_counter FROM segment_features) USING (series_id, cycle_segment_id)
)
SELECT *,
    quantile_cont(score, 0.5) OVER (PARTITION BY series_id) AS warn_thr,
    quantile_cont(score, 0.1) OVER (PARTITION BY series_id) AS crit_thr,
    -- Interpolating between two equal scores must not land a hair below them.
    CASE WHEN score <= crit_thr + 1e-13 THEN 'critical' WHEN score <= warn_thr + 1e-13 THEN 'warn' END AS severity
FROM scored
