SELECT series_id, threshold_sec, count(*) FILTER (gap > threshold_sec) AS n_gaps
FROM (SELECT series_id, gap, unnest([5, 30, 60, 300, 600, 1800, 3600, 86400]) AS threshold_sec FROM raw_gaps)
GROUP BY ALL
