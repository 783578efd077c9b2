WITH measured AS (
    SELECT seq, current,
        coalesce(cycle_counter <> lag(cycle_counter) OVER signal, true) OR silence > 86400e6 AS opens_segment,
        coalesce(epoch_us(datetime) - epoch_us(lag(datetime) OVER signal) >= 86400e6, false) AS shutdown_break,
        CASE WHEN count(*) OVER recent < 10 THEN NULL
             WHEN min(current) OVER recent = max(current) OVER recent THEN 0
             ELSE (current - avg(current) OVER recent) / (stddev_samp(current) OVER recent + 1e-6) END AS z,
        if(cycle_counter IS NULL, NULL, avg(current) OVER one_cycle) AS baseline,
        coalesce(epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_cycle) <= 5e6, false) AS masked,
        coalesce(z > 2.5 AND (current - baseline) / nullif(baseline + 1e-6, 0) > 0.2 AND NOT masked, false) AS candidate,
        list_reduce(list(current) OVER (ORDER BY seq ROWS 500 PRECEDING), lambda level, x: 0.9 * level + 0.1 * x) AS ewma
    FROM (SELECT *, epoch_us(datetime) - epoch_us(lag(datetime) OVER (ORDER BY seq)) AS silence FROM readings)
    WHERE isfinite(current)
    WINDOW signal AS (ORDER BY seq), recent AS (ORDER BY seq ROWS 19 PRECEDING),
        one_cycle AS (PARTITION BY cycle_counter ORDER BY seq)
)
SELECT seq, count(*) FILTER (opens_segment) OVER (ORDER BY seq) AS cycle_segment_id, shutdown_break, z,
    candidate AND lag(candidate, 1, false) OVER (ORDER BY seq) AS spike_flag,
    ewma, NOT shutdown_break AND current - ewma - 0.5 > 5 AS drift_flag
FROM measured
