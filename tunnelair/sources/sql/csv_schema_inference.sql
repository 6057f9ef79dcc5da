WITH lines AS (
    SELECT file_id, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM export_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
),
fields AS (
    SELECT file_id, unnest(range(1, 12))::INT AS position, trim(unnest(f), ' ') AS value,
           unnest(['timestamp', 'station', 'line', 'co2', 'pm25', 'noise_db', 'humidity',
                   'temperature', 'weather', 'passenger_traffic', 'event']) AS column_name
    FROM lines WHERE len(f) = 11
),
judged AS (
    SELECT *, regexp_full_match(value, '[+-]?\d+') AS is_whole,
           regexp_full_match(value, '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN') AS is_number,
           regexp_full_match(value, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND NOT contains(value, '0000')
               AND try_strptime(value, '%Y-%m-%d %H:%M:%S') IS NOT NULL AS is_time
    FROM fields
)
SELECT file_id, position, column_name,
       CASE count(value)
            WHEN 0 THEN 'string'
            WHEN count(TRY_CAST(value AS INT)) FILTER (is_whole) THEN 'int'
            WHEN count(TRY_CAST(value AS BIGINT)) FILTER (is_whole) THEN 'bigint'
            WHEN count(*) FILTER (is_number) THEN 'double'
            WHEN count(*) FILTER (is_time) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS n_values, count(*) FILTER (NOT is_number) AS n_not_numeric
FROM judged GROUP BY file_id, position, column_name
