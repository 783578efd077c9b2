SELECT series_id,
    count(*) AS n_readings,
    count(*) FILTER (current = 0) AS n_zero,
    count(*) FILTER (current IS NULL OR NOT isfinite(current)) AS n_missing,
    n_readings - n_missing AS n_kept,
    count(*) FILTER (datetime IS NULL) AS n_null_time
FROM readings
GROUP BY series_id
