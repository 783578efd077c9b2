WITH measured AS (
    SELECT series_id, old,
        unnest(['mean', 'std', 'rise_time', 'skew', 'kurtosis', 'fft_energy', 'duration_sec', 'max']) AS feature,
        unnest([if(isfinite(v), v, NULL)
                FOR v IN [mean, std, rise_time, skew, kurtosis, fft_energy, duration_sec, max]]) AS value
    FROM segment_features
    JOIN (
        SELECT series_id, cycle_segment_id, coalesce(first(datetime ORDER BY seq) < '2024-01-01', false) AS old
        FROM prepare_readings
        GROUP BY ALL
    ) USING (series_id, cycle_segment_id)
), shares AS (
    SELECT *,
        count(value) FILTER (old) OVER up_to / nullif(count(value) FILTER (old) OVER whole, 0) AS old_share,
        count(value) FILTER (NOT old) OVER up_to / nullif(count(value) FILTER (NOT old) OVER whole, 0) AS new_share
    FROM measured
    WINDOW whole AS (PARTITION BY series_id, feature), up_to AS (PARTITION BY series_id, feature ORDER BY round(value, 8))
)
SELECT series_id, feature, count(value) FILTER (old) AS n_history, count(value) FILTER (NOT old) AS n_new,
    avg(value) FILTER (old) AS history_mean, avg(value) FILTER (NOT old) AS new_mean,
    max(abs(old_share - new_share)) AS distance,
    1.628 * sqrt(1 / nullif(n_history, 0) + 1 / nullif(n_new, 0)) AS critical_distance,
    distance > critical_distance AS shifted
FROM shares
GROUP BY series_id, feature
