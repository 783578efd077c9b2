WITH findings AS (
    SELECT series_id, cycle_counter, last(faulty ORDER BY inspected_at NULLS FIRST, inspection_id) AS faulty
    FROM inspections
    WHERE faulty IS NOT NULL
    GROUP BY series_id, cycle_counter
), hits AS (
    SELECT faulty, unnest(range(6)) AS slot,
        unnest([spike_any, drift_any_raw, shape_severity IS NOT NULL, model_severity IS NOT NULL,
                fused_severity = 'critical', fused_severity <> 'info']) AS hit
    FROM custom_model_verdicts
    JOIN findings USING (series_id, cycle_counter)
)
SELECT detector,
    count(*) FILTER (hit AND faulty) AS tp, count(*) FILTER (hit AND NOT faulty) AS fp,
    count(*) FILTER (faulty AND NOT hit) AS fn, count(*) FILTER (NOT (hit OR faulty)) AS tn,
    tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate
FROM (
    SELECT unnest(range(6)) AS slot,
        unnest(['spike', 'drift', 'shape', 'model', 'fused_critical', 'fused_any']) AS detector
)
LEFT JOIN hits USING (slot)
GROUP BY detector
