WITH of_readings AS (
    SELECT series_id, coalesce(list(check_name) FILTER (NOT passed), []) AS failed
    FROM validate_series
    GROUP BY series_id
), checked AS (
    SELECT series_id,
        round(list_sum([0, risk_weights.spike, risk_weights.drift, risk_weights.shape, risk_weights.model,
                        risk_weights.dropout]), 9) AS weight_sum,
        concat_ws(',',
            if(failed IS NULL, 'empty', NULL),
            if('time_order' IN failed, 'time_order', NULL),
            if('duplicate_times' IN failed, 'duplicate_times', NULL),
            if('missing_values' IN failed, 'missing_values', NULL),
            if('negative_current' IN failed, 'negative_current', NULL),
            if('high_current' IN failed, 'high_current', NULL),
            if(listed AND (sampling_sec IS NULL OR cycle_boundary IS NULL OR inrush_mask_sec IS NULL),
               'missing_setting', NULL),
            if(spike.z_threshold NOT BETWEEN 1 AND 20, 'z_threshold', NULL),
            if(NOT (drift.ewma_alpha > 0 AND drift.ewma_alpha < 1), 'ewma_alpha', NULL),
            if(risk_weights IS NOT NULL AND NOT (weight_sum > 0 AND weight_sum <= 2), 'risk_weights', NULL)
        ) AS errors
    FROM of_readings
    FULL JOIN (SELECT *, true AS listed FROM motor_settings) USING (series_id)
)
SELECT series_id, errors = '' AS is_valid, if(errors = '', 0, len(split(errors, ',')))::INT AS n_errors, errors
FROM checked
