WITH runs AS (
    SELECT *, count(*) FILTER (cycle_start) OVER (PARTITION BY series_id ORDER BY seq) AS run
    FROM prepare_readings
    JOIN (SELECT seq, z FROM detect_spikes) USING (seq)
), measured AS (
    SELECT seq, series_id,
        cycle_counter IS NOT NULL
            AND coalesce(epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_run) <= 5e6, false) AS inrush_mask,
        z, if(cycle_counter IS NULL, NULL, avg(current) OVER one_run) AS cycle_baseline,
        coalesce(z > 2.5 AND (current - cycle_baseline) / nullif(cycle_baseline + 1e-6, 0) > 0.2, false)
            AND NOT inrush_mask AS candidate
    FROM runs
    WINDOW one_run AS (PARTITION BY series_id, run ORDER BY seq)
)
SELECT * EXCLUDE (candidate),
    candidate AND lag(candidate, 1, false) OVER (PARTITION BY series_id ORDER BY seq) AS spike_flag
FROM measured
