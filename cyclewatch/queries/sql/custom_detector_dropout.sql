SELECT seq, series_id,
    count(*) FILTER (abs(current) <= 0.5) OVER (PARTITION BY series_id, live_so_far ORDER BY seq) AS run_length,
    run_length >= 4 AS dropout_flag, dropout_flag::DOUBLE AS severity
FROM (
    SELECT *, count(*) FILTER (abs(current) > 0.5) OVER (PARTITION BY series_id ORDER BY seq) AS live_so_far
    FROM finite_readings
)
