WITH feature_values AS (
    SELECT series_id, cycle_segment_id, unnest(range(8)) AS feature,
        unnest([mean, std, rise_time, skew, kurtosis, fft_energy, duration_sec, max]) AS raw
    FROM segment_features
), filled AS (
    SELECT *, coalesce(raw, avg(raw) OVER motor, 0) AS x, min(raw) OVER motor < max(raw) OVER motor AS varies
    FROM feature_values
    WINDOW motor AS (PARTITION BY series_id, feature)
), scaled AS (
    SELECT *, if(varies, (x - avg(x) OVER motor) / stddev_pop(x) OVER motor, 0) AS standardized
    FROM filled
    WINDOW motor AS (PARTITION BY series_id, feature)
)
SELECT series_id, cycle_segment_id, v[1] AS mean, v[2] AS std, v[3] AS rise_time, v[4] AS skew,
    v[5] AS kurtosis, v[6] AS fft_energy, v[7] AS duration_sec, v[8] AS max
FROM (SELECT series_id, cycle_segment_id, list(standardized ORDER BY feature) AS v FROM scaled GROUP BY ALL)
