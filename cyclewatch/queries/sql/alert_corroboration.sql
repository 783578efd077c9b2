SELECT a.series_id, start_seq, start_time, peak_risk, count(notice_id) AS n_notices,
    count(*) FILTER (confirms) AS n_confirming, count(DISTINCT detector_name) FILTER (confirms) AS n_detectors,
    min(severity) FILTER (confirms) AS worst_severity,
    (epoch_us(start_time) - epoch_us(min(datetime) FILTER (confirms))) / 1e6 AS lead_sec
FROM risk_alerts a
LEFT JOIN (SELECT DISTINCT * EXCLUDE (details), severity IN ('warn', 'critical') AS confirms FROM detector_notices) n
    ON n.series_id = a.series_id AND abs(epoch_us(start_time) - epoch_us(datetime)) <= 60e6
GROUP BY a.series_id, start_seq, start_time, peak_risk
