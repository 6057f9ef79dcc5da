WITH high_hours AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n, sum(pm25) AS total,
           max(pm25) AS peak
    FROM timed_pm25 GROUP BY ALL HAVING round(avg(pm25), 6) >= 60
)
SELECT station_id, min(hour_start) AS start_time, max(hour_start) + INTERVAL 1 HOUR AS end_time,
       count(*) AS n_hours, sum(n)::BIGINT AS n, sum(total) / sum(n) AS pm25_avg, max(peak) AS pm25_max
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY station_id ORDER BY hour_start)) AS run
    FROM high_hours
)
GROUP BY station_id, run
