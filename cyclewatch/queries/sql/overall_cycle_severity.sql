SELECT series_id, cycle_counter, overall_severity FROM stream_cycle_severity
