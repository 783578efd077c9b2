WITH counted AS (
    SELECT *, seq < max(seq) OVER (PARTITION BY series_id ORDER BY arrival_no) AS late
    FROM (SELECT * FROM reading_feed QUALIFY row_number() OVER (PARTITION BY series_id, seq ORDER BY arrival_no) = 1)
), kept AS (
    SELECT *,
        coalesce(cycle_counter <> lag(cycle_counter) OVER in_order, true) AS cycle_start,
        coalesce(epoch_us(datetime) - epoch_us(lag(datetime) OVER in_order) >= 86400e6, false) AS shutdown_break,
        CASE WHEN count(*) OVER recent < 10 THEN NULL
             WHEN min(current) OVER recent = max(current) OVER recent THEN 0
             ELSE (current - avg(current) OVER recent) / (stddev_samp(current) OVER recent + 1e-6) END AS z,
        list_reduce(list(current) OVER (PARTITION BY series_id ORDER BY seq ROWS 500 PRECEDING),
                    lambda level, x: 0.9 * level + 0.1 * x) AS ewma
    FROM counted
    WHERE isfinite(current)
    WINDOW in_order AS (PARTITION BY series_id ORDER BY seq),
        recent AS (PARTITION BY series_id ORDER BY seq ROWS 19 PRECEDING)
), measured AS (
    SELECT *,
        cycle_counter IS NOT NULL
            AND coalesce(epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_run) <= 5e6, false) AS inrush_mask,
        if(cycle_counter IS NULL, NULL, avg(current) OVER one_run) AS cycle_baseline,
        coalesce(z > 2.5 AND (current - cycle_baseline) / nullif(cycle_baseline + 1e-6, 0) > 0.2, false)
            AND NOT inrush_mask AS candidate
    FROM (SELECT *, count(*) FILTER (cycle_start) OVER (PARTITION BY series_id ORDER BY seq) AS run FROM kept)
    WINDOW one_run AS (PARTITION BY series_id, run ORDER BY seq)
)
SELECT series_id, seq, arrival_no, late, inrush_mask, z, cycle_baseline,
    candidate AND lag(candidate, 1, false) OVER (PARTITION BY series_id ORDER BY seq) AS spike_flag,
    ewma, if(shutdown_break, 0, greatest(0, current - ewma - 0.5)) AS cusum_pos, cusum_pos > 5 AS drift_flag
FROM measured
