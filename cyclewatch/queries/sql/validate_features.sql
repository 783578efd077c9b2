WITH feature_values AS (
    SELECT series_id, cycle_segment_id,
        unnest([mean, std, rise_time, skew, kurtosis, fft_energy, duration_sec, max]) AS x
    FROM segment_features
)
SELECT series_id,
    count(DISTINCT cycle_segment_id) AS n_segments,
    count(cycle_segment_id) FILTER (x IS NULL OR isnan(x)) AS n_missing,
    count(*) FILTER (isinf(x)) AS n_infinite,
    n_segments > 0 AND n_missing = 0 AND n_infinite = 0 AS is_valid
FROM (SELECT DISTINCT series_id FROM readings)
LEFT JOIN feature_values USING (series_id)
GROUP BY series_id
