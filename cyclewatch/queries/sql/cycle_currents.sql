SELECT series_id, cycle_counter, count(*) AS n, list(current ORDER BY seq) AS x
FROM finite_readings
WHERE cycle_counter IS NOT NULL
GROUP BY series_id, cycle_counter
