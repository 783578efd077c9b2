SELECT *, (epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY series_id ORDER BY seq))) / 1e6 AS gap
FROM readings
