SELECT series_id, datetime::DATE AS date, count(*) AS n_readings, count(DISTINCT cycle_counter) AS n_cycles,
    count(*) FILTER (spike_flag) AS n_spikes, count(*) FILTER (drift_flag) AS n_drifts,
    avg(current) AS mean_current, max(current) AS max_current, avg(risk) AS mean_risk, max(risk_smoothed) AS peak_risk
FROM custom_model_risk
JOIN readings USING (seq, series_id)
GROUP BY series_id, datetime::DATE
