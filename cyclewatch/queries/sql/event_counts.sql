SELECT 'total' AS dimension, NULL::VARCHAR AS value, count(DISTINCT notice_id) AS n_events FROM detector_notices
UNION ALL
SELECT 'type', detector_name, count(DISTINCT notice_id) FROM detector_notices GROUP BY detector_name
UNION ALL
SELECT 'severity', severity, count(DISTINCT notice_id) FROM detector_notices GROUP BY severity
