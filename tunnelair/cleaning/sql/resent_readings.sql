SELECT station_id, count(*) AS n_rows, count(*) FILTER (copy > 1) AS n_resent,
       avg(pm25) FILTER (isfinite(pm25)) AS pm25_avg,
       avg(pm25) FILTER (isfinite(pm25) AND copy = 1) AS pm25_avg_sent_once
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY timestamp, station_id, line_id, co2, pm25, noise, humidity, temperature,
                     weather, passengers, event
    ) AS copy
    FROM prepared WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY station_id
