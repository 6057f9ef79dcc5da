SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY round(pm25_hourly, 6) DESC, hour)::INT
              AS hour_rank
FROM (SELECT station_id, hour(timestamp)::INT AS hour, count(*) AS n, avg(pm25) AS pm25_hourly
      FROM timed_pm25 GROUP BY ALL)
