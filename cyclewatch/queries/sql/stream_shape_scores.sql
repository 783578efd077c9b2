SELECT series_id, cycle_segment_id, cycle_counter, shape_corr
FROM detection_by_segment
ANTI JOIN last_segments USING (series_id, cycle_segment_id)
WHERE cycle_segment_id >= 5
