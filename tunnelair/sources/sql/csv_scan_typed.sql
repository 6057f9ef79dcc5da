WITH lines AS (
    SELECT file_id, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM export_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT
    file_id,
    CASE WHEN regexp_full_match(f[1], '\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
              AND NOT contains(f[1], '0000')
         THEN try_strptime(f[1], ['%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) END AS timestamp,
    f[2] AS station_id, f[3] AS line_id, f[4]::DOUBLE AS co2, f[5]::DOUBLE AS pm25,
    f[6]::DOUBLE AS noise, f[7]::DOUBLE AS humidity, f[8]::DOUBLE AS temperature,
    f[9] AS weather, f[10]::INT AS passengers, f[11] AS event
FROM lines
WHERE len(f) = 11
  AND NOT list_contains([
      regexp_full_match(trim(x, ' '), '[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN')
      FOR x IN f[4:8]
  ], false)
  AND (f[10] IS NULL OR regexp_full_match(f[10], ' *[+-]?\d+ *') AND TRY_CAST(f[10] AS INT) IS NOT NULL)
