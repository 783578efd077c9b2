SELECT series_id, cycle_counter, count(DISTINCT notice_id) AS n_events,
    first(severity ORDER BY coalesce(list_position(['critical', 'warn', 'info'], severity), 4), notice_id)
        AS overall_severity,
    max(datetime) AS last_time
FROM detector_notices
WHERE series_id IS NOT NULL AND cycle_counter IS NOT NULL
GROUP BY series_id, cycle_counter
