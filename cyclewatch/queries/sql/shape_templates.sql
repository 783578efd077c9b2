SELECT series_id, cycle_counter, pos, (count(*) OVER latest)::INT AS n_cycles, list_avg(list(y) OVER latest) AS template
FROM normalize_cycles
WINDOW latest AS (PARTITION BY series_id, pos ORDER BY cycle_counter ROWS 19 PRECEDING)
QUALIFY n_cycles >= 5
