WITH levels AS (
    SELECT series_id, cycle_counter, avg(ewma) AS ewma_mean, max(cusum_pos) AS cusum_max,
        quantile_cont(avg(ewma), 0.95) OVER (PARTITION BY series_id) AS ewma_thr,
        quantile_cont(max(cusum_pos), 0.95) OVER (PARTITION BY series_id) AS cusum_thr
    FROM prepare_readings
    JOIN detect_drift USING (seq, series_id)
    WHERE cycle_counter IS NOT NULL
    GROUP BY series_id, cycle_counter
)
SELECT *, ewma_mean > ewma_thr AND cusum_max > cusum_thr AS drift_any_tuned
FROM levels
SEMI JOIN segment_features USING (series_id, cycle_counter)
