WITH runs AS (
    SELECT *, count(*) FILTER (NOT raised) OVER (PARTITION BY series_id, anomaly_type ORDER BY seq) AS run
    FROM (
        SELECT *, unnest(['spike', 'drift']) AS anomaly_type, unnest([spike_flag, drift_flag]) AS raised
        FROM flagged_readings
    )
)
SELECT series_id, anomaly_type, min(seq) AS start_seq, max(seq) AS end_seq,
    first(datetime ORDER BY seq) AS start_time, first(cycle_counter ORDER BY seq) AS cycle_counter,
    count(*) AS n_readings, max(current) AS peak_current,
    (epoch_us(last(datetime ORDER BY seq)) - epoch_us(start_time)) / 1e6 AS persistence_sec
FROM runs
WHERE raised
GROUP BY series_id, anomaly_type, run
