SELECT seq, series_id, spike_flag, ewma, drift_flag,
    if(min(current) OVER motor = max(current) OVER motor, 0,
       -abs(current - avg(current) OVER motor) / stddev_pop(current) OVER motor) AS model_score
FROM flagged_readings
WINDOW motor AS (PARTITION BY series_id)
