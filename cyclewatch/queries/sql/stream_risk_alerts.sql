WITH smoothed AS (
    SELECT seq, series_id, datetime, cycle_counter,
        if(nth >= 5, avg(if(spike_flag, 1, 0.3 * drift_flag::DOUBLE)) OVER recent, NULL) AS risk_smoothed,
        coalesce(round(risk_smoothed, 9) >= 0.3, false) AS alarming
    FROM finite_readings
    JOIN stream_spike_detection USING (seq, series_id)
    JOIN detect_drift USING (seq, series_id)
    WINDOW recent AS (PARTITION BY series_id ORDER BY seq ROWS 9 PRECEDING)
)
SELECT * EXCLUDE (alarming)
FROM smoothed
QUALIFY alarming AND NOT lag(alarming, 1, false) OVER (PARTITION BY series_id ORDER BY seq)
