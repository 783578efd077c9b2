SELECT *
FROM prepare_readings
JOIN detect_spikes USING (seq, series_id)
JOIN detect_drift USING (seq, series_id)
