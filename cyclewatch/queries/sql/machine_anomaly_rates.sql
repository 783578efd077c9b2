SELECT mc AS machine_id, count(DISTINCT series_id) AS n_series, count(*) AS n_readings,
    count(*) FILTER (spike_flag) AS n_spikes, count(*) FILTER (drift_flag) AS n_drifts,
    avg((spike_flag OR drift_flag)::INT) AS anomaly_rate
FROM flagged_readings
GROUP BY mc
