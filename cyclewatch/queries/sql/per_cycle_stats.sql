SELECT series_id, cycle_counter, count(*) AS n_readings, sum(current) AS total, avg(current) AS mean,
    median(current) AS median, stddev_samp(current) AS std, var_samp(current) AS var,
    min(current) AS min, max(current) AS max,
    first(current ORDER BY seq) AS first_current, last(current ORDER BY seq) AS last_current,
    count(datetime) AS n_times, count(DISTINCT mc) AS n_machines,
    first(mc ORDER BY seq) FILTER (mc IS NOT NULL) AS first_mc
FROM finite_readings
WHERE cycle_counter IS NOT NULL
GROUP BY series_id, cycle_counter
