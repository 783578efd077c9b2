WITH hits AS (
    SELECT series_id, cycle_counter, unnest(['spike', 'drift', 'shape', 'model']) AS detector,
        unnest([spike_any, drift_any_raw, shape_severity IS NOT NULL, model_severity IS NOT NULL]) AS hit
    FROM custom_model_verdicts
)
SELECT series_id, a.detector AS detector_a, b.detector AS detector_b,
    count(*) FILTER (a.hit AND b.hit) AS n_both, count(*) FILTER (a.hit AND NOT b.hit) AS n_only_a,
    count(*) FILTER (b.hit AND NOT a.hit) AS n_only_b, count(*) FILTER (NOT (a.hit OR b.hit)) AS n_neither,
    n_both / nullif(n_both + n_only_a + n_only_b, 0) AS jaccard
FROM hits a
JOIN hits b USING (series_id, cycle_counter)
WHERE a.detector < b.detector
GROUP BY series_id, a.detector, b.detector
