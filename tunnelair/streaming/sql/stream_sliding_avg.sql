SELECT station, start AS window_start, start + INTERVAL 10 MINUTE AS window_end,
       count(pm25) AS n, avg(pm25) AS avg_pm25
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS start
      FROM timed_feed)
GROUP BY station, start
