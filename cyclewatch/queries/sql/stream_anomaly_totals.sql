SELECT series_id, count(*) AS n_readings, count(*) FILTER (spike_flag) AS n_spikes,
    count(*) FILTER (drift_flag) AS n_drifts, count(*) FILTER (spike_flag OR drift_flag) AS total_anomalies
FROM readings
LEFT JOIN stream_spike_detection USING (seq, series_id)
LEFT JOIN detect_drift USING (seq, series_id)
GROUP BY series_id
