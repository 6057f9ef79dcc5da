WITH slots AS (
    SELECT station_id, timestamp::DATE AS date, avg(passengers) AS crowd, avg(pm25) AS level
    FROM timed_pm25 WHERE pm25 > 0 AND pm25 < 1000 AND passengers >= 0
    GROUP BY station_id, date, hour(timestamp)
)
SELECT scope, station_id, date, count(*) AS n_slots, sum(crowd) AS passenger_hours,
       sum(crowd * level) AS exposure, exposure / nullif(passenger_hours, 0) AS pm25_breathed,
       sum(if(round(level, 6) >= 60, crowd, 0)) / nullif(passenger_hours, 0) AS high_share
FROM (
    SELECT 'station' AS scope, station_id, crowd, level FROM slots
    UNION ALL BY NAME SELECT 'date' AS scope, date, crowd, level FROM slots
    UNION ALL BY NAME SELECT 'all' AS scope, crowd, level FROM slots
)
GROUP BY scope, station_id, date
