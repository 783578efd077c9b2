WITH findings AS (
    SELECT series_id, cycle_counter, last(faulty ORDER BY inspected_at NULLS FIRST, inspection_id) AS faulty
    FROM inspections
    WHERE faulty IS NOT NULL
    GROUP BY series_id, cycle_counter
), peaks AS (
    SELECT series_id, cycle_counter, max(z) FILTER (NOT inrush_mask) AS spike, max(cusum_pos) AS drift,
        max(risk_smoothed) AS risk
    FROM flagged_readings
    JOIN (SELECT seq, risk_smoothed FROM custom_model_risk) USING (seq)
    GROUP BY ALL
), measures(measure, slot, sign) AS (
    VALUES ('model', 1, -1), ('shape', 2, -1), ('spike', 3, 1), ('drift', 4, 1), ('risk', 5, 1)
), cycles AS MATERIALIZED (
    SELECT measure, faulty, sign * round([worst_model_score, shape_corr, spike, drift, risk][slot], 8) AS badness
    FROM custom_model_verdicts
    JOIN findings USING (series_id, cycle_counter)
    JOIN peaks USING (series_id, cycle_counter)
    LEFT JOIN detect_shape USING (series_id, cycle_counter), measures
    WHERE badness IS NOT NULL
), limits AS (
    SELECT measure, faulty, badness,
        count(*) FILTER (faulty) OVER worst_first AS tp, count(*) FILTER (NOT faulty) OVER worst_first AS fp,
        2 * tp / (tp + fp + count(*) FILTER (faulty) OVER (PARTITION BY measure)) AS f1,
        rank() OVER (PARTITION BY measure ORDER BY badness) + (count(*) OVER (PARTITION BY measure, badness) - 1) / 2
            AS middle_rank
    FROM cycles
    WINDOW worst_first AS (PARTITION BY measure ORDER BY badness DESC)
), summed AS (
    SELECT measure, sign, count(*) FILTER (faulty) AS n_faulty, count(*) FILTER (NOT faulty) AS n_sound,
        (sum(middle_rank) FILTER (faulty) - n_faulty * (n_faulty + 1) / 2) / nullif(n_faulty * n_sound, 0) AS roc_auc,
        if(n_faulty * n_sound > 0, first({badness: badness, tp: tp, fp: fp, f1: f1} ORDER BY f1 DESC, tp + fp), NULL)
            AS best
    FROM measures
    LEFT JOIN limits USING (measure)
    GROUP BY measure, sign
)
SELECT measure, n_faulty, n_sound, roc_auc, sign * best.badness AS best_limit, best.tp, best.fp, best.f1
FROM summed
