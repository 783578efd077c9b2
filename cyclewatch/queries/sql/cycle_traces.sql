SELECT series_id, cycle_counter,
    row_number() OVER (PARTITION BY series_id, cycle_counter ORDER BY seq) - 1 AS pos, seq, current
FROM finite_readings
SEMI JOIN cycle_requests USING (series_id, cycle_counter)
