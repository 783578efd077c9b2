WITH first_arrivals AS (
    SELECT *
    FROM readings
    WHERE datetime IS NOT NULL AND current BETWEEN 0 AND 1000
    QUALIFY seq = min(seq) OVER (PARTITION BY series_id, datetime)
)
SELECT seq, series_id, row_number() OVER (PARTITION BY series_id ORDER BY datetime) - 1 AS time_pos,
    datetime, mc, cycle_counter, current
FROM first_arrivals
