WITH headers AS (
    SELECT file_id, split(replace(arg_min(line_text, line_no), '"', ''), ',') AS names
    FROM export_lines
    WHERE trim(line_text) <> ''
    GROUP BY file_id
)
SELECT file_id, count(record_no) AS n_readings, count(*) FILTER (current = 0) AS n_zero,
    n_readings - count(current) AS n_missing, count(current) AS n_kept, n_readings - count(datetime) AS n_null_time
FROM headers
LEFT JOIN load_csv_exports USING (file_id)
WHERE list_has_all(names, ['datetime', 'cycle_counter', 'current'])
GROUP BY file_id
