WITH labelled AS (
    SELECT *,
        CASE WHEN abs(current) <= 0.5 THEN 'idle'
             WHEN current - 1.2 * median(current) OVER (PARTITION BY series_id, cycle_counter) > 1e-9 THEN 'high'
             ELSE 'steady' END AS phase
    FROM finite_readings
    WHERE cycle_counter IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY series_id, cycle_counter ORDER BY seq) AS phase_no
    FROM (
        SELECT *, phase IS DISTINCT FROM lag(phase) OVER (PARTITION BY series_id, cycle_counter ORDER BY seq) AS opens
        FROM labelled
    )
)
SELECT series_id, cycle_counter, phase_no, phase, min(seq) AS start_seq, count(*) AS n_readings,
    avg(current) AS mean_current,
    (epoch_us(last(datetime ORDER BY seq)) - epoch_us(first(datetime ORDER BY seq))) / 1e6 AS duration_sec
FROM numbered
GROUP BY ALL
