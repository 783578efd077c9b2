SELECT series_id, cycle_counter,
    list_median([abs(v - middle) FOR v IN x]) AS mad,
    coalesce(list_sum([abs(x[i + 1] - x[i]) FOR i IN range(1, n)]), 0) AS total_variation
FROM (SELECT *, list_median(x) AS middle FROM cycle_currents)
