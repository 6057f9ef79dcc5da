SELECT station, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       count(pm25) AS n, avg(pm25) AS avg_pm25
FROM timed_feed GROUP BY station, window_start
