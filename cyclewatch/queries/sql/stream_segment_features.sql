SELECT * FROM segment_features ANTI JOIN last_segments USING (series_id, cycle_segment_id)
