SELECT station_id, timestamp::DATE AS date, count(*) AS n, avg(pm25) AS pm25_avg, max(pm25) AS pm25_max,
       first(timestamp ORDER BY pm25 DESC, timestamp) AS peak_time,
       count(*) FILTER (pm25 < 25) AS n_low, count(*) FILTER (pm25 >= 25 AND pm25 < 60) AS n_moderate,
       count(*) FILTER (pm25 >= 60) AS n_high
FROM timed_pm25 GROUP BY ALL
