WITH RECURSIVE limits AS MATERIALIZED (
    SELECT series_id,
        if(isfinite(sampling_sec) AND sampling_sec > 0, sampling_sec, 0.5) AS cadence,
        if(isfinite(inrush_mask_sec), inrush_mask_sec, 5) AS mask_sec,
        if(spike.z_threshold BETWEEN 1 AND 20, spike.z_threshold, 5) AS z_limit,
        if(isfinite(spike.pct_over_baseline), spike.pct_over_baseline, 0.2) AS pct_limit,
        if(isfinite(spike.min_duration_sec) AND spike.min_duration_sec > 0, spike.min_duration_sec, 1) AS duration,
        if(drift.ewma_alpha > 0 AND drift.ewma_alpha < 1, drift.ewma_alpha, 0.1) AS alpha,
        if(isfinite(drift.cusum_k), drift.cusum_k, 0.5) AS k,
        if(isfinite(drift.cusum_h), drift.cusum_h, 5) AS h,
        coalesce(drift.reset_on_shutdown, true) AS resets,
        least(ceil(10 / cadence), 1e15)::BIGINT AS width,
        least(ceil(duration / cadence), 1e15)::BIGINT AS needed
    FROM (SELECT DISTINCT series_id FROM readings)
    LEFT JOIN motor_settings USING (series_id)
), smoothed AS (
    SELECT series_id, nth, alpha, current AS ewma FROM finite_readings JOIN limits USING (series_id) WHERE nth = 1
    UNION ALL
    SELECT r.series_id, r.nth, alpha, (1 - alpha) * ewma + alpha * current
    FROM smoothed s
    JOIN finite_readings r ON r.series_id = s.series_id AND r.nth = s.nth + 1
), measured AS (
    SELECT *,
        coalesce(cycle_time_sec <= mask_sec, false) AS masked,
        CASE WHEN count(*) OVER recent < greatest(2, width // 2) THEN NULL
             WHEN min(current) OVER recent = max(current) OVER recent THEN 0
             ELSE (current - avg(current) OVER recent) / (stddev_samp(current) OVER recent + 1e-6) END AS z
    FROM prepare_readings
    JOIN (SELECT seq, nth FROM finite_readings) USING (seq)
    JOIN (SELECT seq, cycle_time_sec FROM inrush_mask) USING (seq)
    JOIN (SELECT seq, pct_over_baseline FROM detect_spikes) USING (seq)
    JOIN limits USING (series_id)
    WINDOW recent AS (PARTITION BY series_id ORDER BY seq ROWS (width - 1) PRECEDING)
)
SELECT seq, series_id, masked AS inrush_mask, z,
    count(*) FILTER (z > z_limit AND pct_over_baseline > pct_limit AND NOT masked)
        OVER (PARTITION BY series_id ORDER BY seq ROWS (needed - 1) PRECEDING) = needed AS spike_flag,
    ewma, if(resets AND shutdown_break, 0, greatest(0, current - ewma - k)) AS cusum_pos, cusum_pos > h AS drift_flag
FROM measured
JOIN smoothed USING (series_id, nth)
