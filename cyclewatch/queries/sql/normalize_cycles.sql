WITH grid AS (
    SELECT *, pos * (n - 1) // 99 + 1 AS below, (pos * (n - 1) % 99) / 99 AS share
    FROM (SELECT *, unnest(range(100)) AS pos FROM cycle_currents)
)
SELECT series_id, cycle_counter, pos::INT AS pos, x[below] + share * (x[least(below + 1, n)] - x[below]) AS y
FROM grid
