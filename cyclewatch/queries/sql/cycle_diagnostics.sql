SELECT series_id, cycle_counter, n AS length, avg(v) AS mean, stddev_samp(v) AS std, max(v) AS max,
    avg(v) FILTER (i < greatest(1, n // 10)) AS early_mean,
    avg(v) FILTER (i >= n - greatest(1, n // 10)) AS late_mean,
    regr_slope(v, i) FILTER (n >= 10 AND i < n // 5) AS rise_slope,
    regr_slope(v, i) FILTER (n >= 10 AND i >= n - n // 5) AS fall_slope
FROM (SELECT series_id, cycle_counter, n, unnest(x) AS v, unnest(range(n)) AS i FROM cycle_currents)
GROUP BY series_id, cycle_counter, n
