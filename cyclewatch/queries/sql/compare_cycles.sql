SELECT request_id, series_id, cycle_counter AS cycle, label, coalesce(n, 0) AS length,
    list_avg(x) AS mean, list_stddev_samp(x) AS std, list_min(x) AS min, list_max(x) AS max
FROM cycle_requests
LEFT JOIN cycle_currents USING (series_id, cycle_counter)
