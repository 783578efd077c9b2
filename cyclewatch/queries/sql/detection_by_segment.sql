WITH measured AS (
    SELECT p.*,
        avg(current) OVER one_segment AS baseline,
        coalesce(epoch_us(datetime) - epoch_us(first_value(datetime) OVER one_segment) <= 5e6, false) AS masked,
        coalesce(z > 2.5 AND (current - baseline) / nullif(baseline + 1e-6, 0) > 0.2 AND NOT masked, false) AS candidate
    FROM prepare_readings p
    JOIN (SELECT seq, z FROM detect_spikes) USING (seq)
    WINDOW one_segment AS (PARTITION BY series_id, cycle_segment_id ORDER BY seq)
), segments AS MATERIALIZED (
    SELECT series_id, cycle_segment_id, cycle_counter, count(*) AS n, count(*) FILTER (masked) AS n_inrush,
        count(*) FILTER (candidate AND follows_candidate) AS n_spikes, list(current ORDER BY seq) AS x
    FROM (SELECT *, lag(candidate) OVER (PARTITION BY series_id ORDER BY seq) AS follows_candidate FROM measured)
    GROUP BY series_id, cycle_segment_id, cycle_counter
), points AS (
    SELECT series_id, cycle_segment_id, pos, pos * (n - 1) // 99 + 1 AS below,
        x[below] + (pos * (n - 1) % 99) / 99 * (x[least(below + 1, n)] - x[below]) AS y
    FROM (SELECT *, unnest(range(100)) AS pos FROM segments)
), scored AS (
    SELECT series_id, cycle_segment_id,
        if(min(y) = max(y) OR min(t) = max(t), 0,
           covar_pop(y, t) / ((stddev_samp(y) + 1e-6) * (stddev_samp(t) + 1e-6))) AS shape_corr
    FROM (
        SELECT *, list_avg(list(y) OVER (PARTITION BY series_id, pos ORDER BY cycle_segment_id ROWS 19 PRECEDING)) AS t
        FROM points
    )
    WHERE cycle_segment_id >= 5
    GROUP BY series_id, cycle_segment_id
)
SELECT series_id, cycle_segment_id, cycle_counter, n AS n_readings, n_inrush, n_spikes, shape_corr,
    CASE WHEN shape_corr <= quantile_cont(shape_corr, 0.05) OVER (PARTITION BY series_id) THEN 'critical'
         WHEN shape_corr <= quantile_cont(shape_corr, 0.10) OVER (PARTITION BY series_id) THEN 'warn'
    END AS shape_severity
FROM segments
LEFT JOIN scored USING (series_id, cycle_segment_id)
