SELECT series_id, cycle_counter, count(*) AS n_readings, avg(current) AS mean, stddev_samp(current) AS std,
    min(current) AS min, max(current) AS max,
    first(datetime ORDER BY seq) AS first_time, last(current ORDER BY seq) AS last_current
FROM finite_readings
WHERE cycle_counter IS NOT NULL
GROUP BY series_id, cycle_counter
