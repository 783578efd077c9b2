SELECT series_id, max(cycle_segment_id) AS cycle_segment_id FROM prepare_readings GROUP BY series_id
