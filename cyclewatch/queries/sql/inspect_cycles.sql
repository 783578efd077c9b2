SELECT * REPLACE (coalesce(length, 0) AS length)
FROM (SELECT DISTINCT series_id, cycle_counter FROM cycle_requests)
LEFT JOIN cycle_diagnostics USING (series_id, cycle_counter)
WHERE series_id IS NOT NULL AND cycle_counter IS NOT NULL
