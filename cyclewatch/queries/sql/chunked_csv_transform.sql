SELECT * EXCLUDE (date), current = 0 AS idle, current BETWEEN 0 AND 1000 AS in_range
FROM load_csv_exports
WHERE current IS NOT NULL
