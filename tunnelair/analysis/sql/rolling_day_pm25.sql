SELECT reading_id, station_id, timestamp, pm25, count(*) OVER w AS n_24h, avg(pm25) OVER w AS pm25_24h
FROM timed_pm25
WINDOW w AS (PARTITION BY station_id ORDER BY timestamp RANGE INTERVAL 86399 SECOND PRECEDING)
