SELECT * FROM reading_events WHERE anomaly_type <> 'spike'
UNION ALL
SELECT series_id, seq, datetime, datetime::DATE, mc, cycle_counter, cycle_segment_id, 'spike', 'critical', NULL,
    'z>5 & >20% over baseline; inrush masked', 'critical'
FROM prepare_readings
JOIN stream_spike_detection USING (seq, series_id)
WHERE spike_flag
