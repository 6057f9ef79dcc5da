WITH hours AS (
    SELECT station_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS n,
           avg(pm25) AS pm25_hourly
    FROM timed_pm25 GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER w) AS distance,
           lead(pm25_hourly) OVER w - pm25_hourly AS change
    FROM hours WINDOW w AS (PARTITION BY station_id ORDER BY hour_start)
)
FROM hours
UNION ALL
SELECT station_id, hour_start + to_hours(step), 0, pm25_hourly + change * step / distance
FROM gaps JOIN range(1, 13) steps(step) ON step < distance WHERE distance <= 13
