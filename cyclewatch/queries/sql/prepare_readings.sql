WITH kept AS (
    SELECT *,
        (epoch_us(datetime) - epoch_us(lag(datetime) OVER series)) / 1e6 AS dt_diff,
        coalesce(cycle_counter <> lag(cycle_counter) OVER series, true) AS cycle_start
    FROM raw_gaps
    WHERE isfinite(current)
    WINDOW series AS (PARTITION BY series_id ORDER BY seq)
)
SELECT seq, series_id, datetime, mc, cycle_counter, current, dt_diff,
    coalesce(dt_diff >= 30 AND dt_diff < 300, false) AS medium_gap,
    coalesce(dt_diff >= 86400, false) AS shutdown_break,
    cycle_start,
    count(*) FILTER (cycle_start OR gap > 86400) OVER (PARTITION BY series_id ORDER BY seq) AS cycle_segment_id
FROM kept
