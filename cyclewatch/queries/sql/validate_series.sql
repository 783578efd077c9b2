WITH counts AS (
    SELECT series_id,
        count(*) AS n,
        count(*) FILTER (datetime IS NULL OR gap < 0) AS time_order,
        count(*) - count(DISTINCT [datetime]) AS duplicate_times,
        count(*) FILTER (current IS NULL OR isnan(current)) AS missing_values,
        count(*) FILTER (current < 0) AS negative_current,
        count(*) FILTER (current > 1000 AND NOT isnan(current)) AS high_current
    FROM raw_gaps
    GROUP BY series_id
)
SELECT series_id, check_name, n_bad, if(check_name = 'missing_values', 2 * n_bad <= n, n_bad = 0) AS passed
FROM counts
UNPIVOT (n_bad FOR check_name IN (time_order, duplicate_times, missing_values, negative_current, high_current))
