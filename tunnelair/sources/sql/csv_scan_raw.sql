WITH lines AS (
    SELECT file_id, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM export_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT file_id, f[1] AS timestamp, f[2] AS station, f[3] AS line, f[4] AS co2, f[5] AS pm25,
       f[6] AS noise_db, f[7] AS humidity, f[8] AS temperature, f[9] AS weather,
       f[10] AS passenger_traffic, f[11] AS event, len(f) <> 11 AS malformed
FROM lines
