SELECT series_id,
    count(DISTINCT cycle_segment_id) AS n_segments,
    count(DISTINCT cycle_counter) AS n_cycles,
    count(*) FILTER (shutdown_break) AS n_shutdowns,
    count(*) FILTER (medium_gap) AS n_medium_gaps
FROM (SELECT DISTINCT series_id FROM readings)
LEFT JOIN prepare_readings USING (series_id)
GROUP BY series_id
