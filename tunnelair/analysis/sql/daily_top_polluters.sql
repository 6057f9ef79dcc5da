SELECT date, row_number() OVER (PARTITION BY date ORDER BY round(pm25_avg, 6) DESC, station_id)::INT
           AS polluter_rank,
       station_id, n, pm25_avg
FROM (SELECT timestamp::DATE AS date, station_id, count(*) AS n, avg(pm25) AS pm25_avg
      FROM timed_pm25 GROUP BY ALL)
QUALIFY polluter_rank <= 10
