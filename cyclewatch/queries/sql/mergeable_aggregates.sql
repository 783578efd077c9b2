WITH members AS (
    SELECT series_id, cycle_counter, seq, current FROM finite_readings WHERE cycle_counter IS NOT NULL
    UNION ALL
    SELECT series_id, NULL, seq, current FROM finite_readings
), compared AS (
    SELECT *, max(current) OVER in_order - current AS fallen, current <= lag(current) OVER in_order AS ends_rise,
        current - avg(current) OVER (PARTITION BY series_id, cycle_counter) AS deviation
    FROM members
    WINDOW in_order AS (PARTITION BY series_id, cycle_counter ORDER BY seq)
), rises AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, cycle_counter, rise) AS rise_length
    FROM (
        SELECT *, count(*) FILTER (ends_rise) OVER (PARTITION BY series_id, cycle_counter ORDER BY seq) AS rise
        FROM compared
    )
), totals AS (
    SELECT series_id, cycle_counter, count(*) AS n, quantile_cont(current, 0.95) AS p95, stddev_samp(current) AS std,
        min(current) = max(current) AS is_flat, avg(deviation ** 3) / avg(deviation ** 2) ** 1.5 AS biased_skew,
        product(sign(current)) AS product_sign, exp(fsum(ln(nullif(abs(current), 0)))) AS product_size,
        max(fallen) AS largest_drop, max(rise_length) AS longest_rise
    FROM rises
    GROUP BY ALL
)
SELECT series_id, cycle_counter, n AS n_readings, p95, std / sqrt(n) AS sem,
    CASE WHEN n < 3 THEN NULL WHEN is_flat THEN 0 ELSE biased_skew * sqrt(n * (n - 1)) / (n - 2) END AS skew,
    CASE WHEN product_sign = 0 THEN 0 WHEN isfinite(product_size) THEN product_sign * product_size END AS prod,
    largest_drop, longest_rise
FROM totals
