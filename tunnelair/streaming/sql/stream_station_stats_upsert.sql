SELECT station_id, count(*) AS n_rows, count(*) FILTER (origin = 'feed') AS n_feed,
       avg(pm25) AS pm25_avg, max(pm25) AS pm25_max, avg(co2) FILTER (isfinite(co2)) AS co2_avg,
       avg(noise) FILTER (isfinite(noise)) AS noise_avg
FROM cleaned GROUP BY station_id
