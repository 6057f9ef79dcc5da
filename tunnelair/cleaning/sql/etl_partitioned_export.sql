SELECT date, count(*) AS n_rows, count(DISTINCT station_id) AS n_stations,
       min(timestamp) AS first_time, max(timestamp) AS last_time, avg(pm25) AS pm25_avg
FROM clean_raw GROUP BY date
