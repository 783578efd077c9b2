SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY seq) AS nth
FROM readings
WHERE isfinite(current)
