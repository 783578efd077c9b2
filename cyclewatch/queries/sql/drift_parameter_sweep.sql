WITH RECURSIVE smoothed AS (
    SELECT series_id, seq, nth, unnest([0.001, 0.01, 0.1, 0.3]::DOUBLE[]) AS ewma_alpha, current AS ewma
    FROM finite_readings
    WHERE nth = 1
    UNION ALL
    SELECT r.series_id, r.seq, r.nth, ewma_alpha, (1 - ewma_alpha) * ewma + ewma_alpha * current
    FROM smoothed s
    JOIN finite_readings r ON r.series_id = s.series_id AND r.nth = s.nth + 1
), grid AS (
    SELECT *, if(shutdown_break, 0, greatest(0, current - ewma - 0.5)) AS excess,
        unnest([2.5, 5, 10]::DOUBLE[]) AS cusum_h
    FROM smoothed
    JOIN prepare_readings USING (series_id, seq)
)
SELECT series_id, ewma_alpha, cusum_h, count(*) FILTER (excess > cusum_h) AS n_readings,
    count(DISTINCT cycle_counter) FILTER (excess > cusum_h) AS n_cycles, max(excess) AS max_cusum
FROM grid
GROUP BY ALL
