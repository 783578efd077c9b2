WITH ranked AS (
    SELECT *, least(6, row_number() OVER (PARTITION BY series_id, hour_start ORDER BY start_time, start_seq)) AS turn
    FROM (SELECT *, date_trunc('hour', start_time) AS hour_start FROM risk_alerts)
)
SELECT series_id, hour_start, first(start_seq ORDER BY start_time, start_seq) AS start_seq,
    if(turn = 6, 'aggregate', 'alert') AS kind, count(*) AS n_alerts, max(peak_risk) AS peak_risk
FROM ranked
GROUP BY series_id, hour_start, turn
