WITH columns AS (
    SELECT unnest(range(11)) AS place,
           unnest(['timestamp', 'station', 'line', 'co2', 'pm25', 'noise_db', 'humidity',
                   'temperature', 'weather', 'passenger_traffic', 'event']) AS column_name
),
cells AS (
    SELECT unnest(range(11)) AS place,
           unnest([source.timestamp, source.station, source.line, source.co2, source.pm25,
                   source.noise_db, source.humidity, source.temperature, source.weather,
                   source.passenger_traffic, source.event]) AS text,
           unnest([timestamp IS NULL, false, false, co2 IS NULL, pm25 IS NULL, noise IS NULL,
                   humidity IS NULL, temperature IS NULL, false, passengers IS NULL, false]) AS lost
    FROM typed_texts WHERE origin = 'raw'
)
SELECT column_name, count(cells.place) AS n_rows, n_rows - count(text) AS n_null,
       count(*) FILTER (trim(text, ' ') = '') AS n_blank,
       count(*) FILTER (trim(text, ' ') NOT IN ('', text)) AS n_padded,
       count(*) FILTER (trim(text, ' ') <> '' AND lost) AS n_unparsable
FROM columns LEFT JOIN cells ON cells.place = columns.place GROUP BY column_name
