WITH stretches AS (
    SELECT seq, series_id, resid,
        if(shutdown_break OR row_number() OVER series = 1, 0, resid - 0.5) AS step,
        count(*) FILTER (shutdown_break) OVER series AS stretch
    FROM prepare_readings
    JOIN detect_drift USING (seq, series_id)
    WINDOW series AS (PARTITION BY series_id ORDER BY seq)
), walked AS (
    SELECT *, sum(step) OVER (PARTITION BY series_id, stretch ORDER BY seq) AS walk FROM stretches
)
SELECT seq, series_id, resid,
    walk - min(walk) OVER (PARTITION BY series_id, stretch ORDER BY seq) AS cusum, cusum > 5 AS drift_flag
FROM walked
