-- A reading 500 rows back weighs less than 1e-22, so folding that many gives the whole recurrence.
WITH smoothed AS (
    SELECT *,
        list_reduce(list(current) OVER (PARTITION BY series_id ORDER BY seq ROWS 500 PRECEDING),
                    lambda level, x: 0.9 * level + 0.1 * x) AS ewma
    FROM prepare_readings
)
SELECT seq, series_id, ewma, current - ewma AS resid,
    if(shutdown_break, 0, greatest(0, resid - 0.5)) AS cusum_pos, cusum_pos > 5 AS drift_flag
FROM smoothed
