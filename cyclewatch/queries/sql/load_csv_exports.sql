WITH lines AS MATERIALIZED (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
        [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT DISTINCT * FROM export_lines WHERE trim(line_text) <> '')
), texts AS (
    SELECT file_id, line.record_no,
        trim(line.fields[list_position(head.fields, 'datetime')]) AS t,
        line.fields[list_position(head.fields, 'mc')] AS mc,
        trim(line.fields[list_position(head.fields, 'cycle_counter')]) AS c,
        trim(line.fields[list_position(head.fields, 'date')]) AS d,
        trim(line.fields[list_position(head.fields, 'current')]) AS x
    FROM lines line
    JOIN lines head USING (file_id)
    WHERE head.record_no = 0 AND line.record_no > 0
        AND list_has_all(head.fields, ['datetime', 'cycle_counter', 'current'])
)
SELECT file_id, record_no,
    if(t SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AND t >= '0001',
       try_cast(t AS TIMESTAMP), NULL) AS datetime,
    nullif(mc, '') AS mc,
    if(c SIMILAR TO '[+-]?\d+(\.0)?', try_cast(split_part(c, '.', 1) AS BIGINT), NULL) AS cycle_counter,
    if(d SIMILAR TO '\d{4}-\d\d-\d\d' AND d >= '0001', try_cast(d AS DATE), NULL) AS date,
    if(x SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(x AS DOUBLE)),
       try_cast(x AS DOUBLE), NULL) AS current
FROM texts
