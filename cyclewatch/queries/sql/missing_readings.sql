SELECT series_id, seq, datetime,
    CASE WHEN isnan(current) THEN 'nan' WHEN isinf(current) THEN 'infinite' ELSE 'null' END AS reason
FROM readings
WHERE current IS NULL OR NOT isfinite(current)
