WITH kinds AS (
    SELECT *,
        unnest([medium_gap, shutdown_break, spike_flag, drift_flag]) AS raised,
        unnest(['medium_gap_30s_5m', 'shutdown_break', 'spike', 'drift']) AS anomaly_type,
        unnest(['info', 'info', 'critical', 'warn']) AS severity,
        unnest(['', 'baseline reset', 'z>5 & >20% over baseline; inrush masked', 'EWMA/CUSUM']) AS notes
    FROM flagged_readings
)
SELECT series_id, seq, datetime, datetime::DATE AS date, mc AS machine_id, cycle_counter,
    cycle_segment_id AS segment_id, anomaly_type, severity, NULL::DOUBLE AS persistence_sec, notes,
    severity AS log_level
FROM kinds
WHERE raised
