WITH measured AS (
    SELECT r.seq, r.series_id, m.inrush_mask,
        CASE WHEN nth < 10 THEN NULL
             WHEN min(current) OVER recent = max(current) OVER recent THEN 0
             ELSE (current - avg(current) OVER recent) / (stddev_samp(current) OVER recent + 1e-6) END AS z,
        if(r.cycle_counter IS NULL, NULL, avg(current) OVER one_cycle) AS cycle_baseline,
        (current - cycle_baseline) / nullif(cycle_baseline + 1e-6, 0) AS pct_over_baseline,
        coalesce(z > 2.5 AND pct_over_baseline > 0.2 AND NOT m.inrush_mask, false) AS candidate
    FROM finite_readings r
    JOIN inrush_mask m ON r.seq = m.seq
    WINDOW recent AS (PARTITION BY r.series_id ORDER BY r.seq ROWS 19 PRECEDING),
        one_cycle AS (PARTITION BY r.series_id, r.cycle_counter ORDER BY r.seq)
)
SELECT * EXCLUDE (candidate),
    candidate AND lag(candidate, 1, false) OVER (PARTITION BY series_id ORDER BY seq) AS spike_flag,
    spike_flag::DOUBLE AS spike_severity
FROM measured
