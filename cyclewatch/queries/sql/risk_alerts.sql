WITH runs AS (
    SELECT *, count(*) FILTER (NOT alarming) OVER (PARTITION BY series_id ORDER BY seq) AS run
    FROM (SELECT *, coalesce(round(risk_smoothed, 9) >= 0.3, false) AS alarming FROM custom_model_risk)
    JOIN readings USING (seq, series_id)
)
SELECT series_id, min(seq) AS start_seq, max(seq) AS end_seq, first(datetime ORDER BY seq) AS start_time,
    first(cycle_counter ORDER BY seq) AS cycle_counter, count(*) AS n_readings, max(risk_smoothed) AS peak_risk
FROM runs
WHERE alarming
GROUP BY series_id, run
