SELECT station_id, count(*) AS n_rows, avg(pm25) AS pm25_avg, max(pm25) AS pm25_max,
       avg(co2) FILTER (isfinite(co2)) AS co2_avg, avg(noise) FILTER (isfinite(noise)) AS noise_avg,
       count(*) FILTER (pm25 > threshold) AS n_anomalies
FROM clean_raw, (SELECT avg(pm25) + 3 * nullif(stddev_samp(pm25), 0) AS threshold FROM clean_raw)
GROUP BY station_id
