SELECT line_id, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations, avg(pm25) AS pm25_avg,
       max(pm25) AS pm25_max, avg(co2) AS co2_avg, avg(noise) AS noise_avg
FROM measured GROUP BY line_id
