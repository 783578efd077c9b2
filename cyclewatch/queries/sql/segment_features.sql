WITH segments AS (
    SELECT series_id, cycle_segment_id, any_value(cycle_counter) AS cycle_counter, count(*) AS n,
        list(current ORDER BY seq) AS x, list(epoch_us(datetime) ORDER BY seq) AS t,
        min(current) AS low, max(current) AS high, if(low = high, low, avg(current)) AS mean
    FROM prepare_readings
    GROUP BY series_id, cycle_segment_id
    HAVING count(*) >= 5
), moments AS (
    SELECT *,
        list_avg([(v - mean) ** 2 FOR v IN x]) AS m2,
        list_avg([(v - mean) ** 3 FOR v IN x]) AS m3,
        list_avg([(v - mean) ** 4 FOR v IN x]) AS m4
    FROM segments
)
SELECT series_id, cycle_segment_id, cycle_counter, n AS length, (t[n] - t[1]) / 1e6 AS duration_sec,
    mean, sqrt(m2) AS std, low AS min, high AS max, high - low AS range,
    greatest(list_position(x, high) - coalesce(list_position([v > 0 FOR v IN x], true), 1), 0)::BIGINT AS rise_time,
    if(low < high, m3 / m2 ** 1.5, NULL) AS skew,
    if(low < high, m4 / m2 ** 2 - 3, NULL) AS kurtosis,
    list_sum([(x[i] + x[i + 1]) / 2 FOR i IN range(1, n)]) AS auc,
    (n * list_sum([v * v FOR v IN x]) + list_sum(x) ** 2
        + if(n % 2 = 0, (list_sum(x[1:n:2]) - list_sum(x[2:n:2])) ** 2, 0)) / 2 AS fft_energy
FROM moments
