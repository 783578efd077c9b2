WITH kept AS (
    SELECT *,
        (epoch_us(datetime) - epoch_us(lag(datetime) OVER one_file)) / 1e6 AS dt_diff,
        coalesce(cycle_counter <> lag(cycle_counter) OVER one_file, true) AS cycle_start
    FROM (
        SELECT *, epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY file_id ORDER BY record_no)) AS silence
        FROM load_csv_exports
    )
    WHERE current IS NOT NULL
    WINDOW one_file AS (PARTITION BY file_id ORDER BY record_no)
)
SELECT file_id, record_no, datetime, mc, cycle_counter, current, dt_diff,
    coalesce(dt_diff >= 30 AND dt_diff < 300, false) AS medium_gap,
    coalesce(dt_diff >= 86400, false) AS shutdown_break,
    cycle_start,
    count(*) FILTER (cycle_start OR silence > 86400e6) OVER (PARTITION BY file_id ORDER BY record_no) AS cycle_segment_id
FROM kept
