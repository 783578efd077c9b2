WITH grid AS (
    SELECT *, unnest([1, 2, 3]) AS min_rows
    FROM (
        SELECT *, unnest([1, 1.5, 2, 2.5, 3, 4, 5]::DOUBLE[]) AS z_threshold
        FROM detect_spikes
        JOIN (SELECT seq, cycle_counter FROM readings) USING (seq)
    )
), judged AS (
    SELECT *,
        count(*) FILTER (z > z_threshold AND pct_over_baseline > 0.2 AND NOT inrush_mask) OVER recent = min_rows AS hit
    FROM grid
    WINDOW recent AS (PARTITION BY series_id, z_threshold, min_rows ORDER BY seq ROWS (min_rows - 1) PRECEDING)
)
SELECT series_id, z_threshold, min_rows,
    count(*) FILTER (hit) AS n_readings, count(DISTINCT cycle_counter) FILTER (hit) AS n_cycles
FROM judged
GROUP BY ALL
