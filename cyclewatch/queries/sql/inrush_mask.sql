SELECT seq, series_id, cycle_counter,
    if(cycle_counter IS NULL, NULL,
       (epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_cycle)) / 1e6) AS cycle_time_sec,
    coalesce(cycle_time_sec <= 5, false) AS inrush_mask
FROM finite_readings
WINDOW one_cycle AS (PARTITION BY series_id, cycle_counter ORDER BY seq)
