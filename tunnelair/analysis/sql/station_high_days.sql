WITH RECURSIVE days AS (
    SELECT station_id, timestamp::DATE AS date, avg(pm25) AS mean, round(mean, 6) >= 60 AS is_over
    FROM timed_pm25 GROUP BY station_id, date
),
runs AS (
    SELECT station_id, date, 1::BIGINT AS length FROM days WHERE is_over
    UNION ALL
    SELECT station_id, days.date, length + 1
    FROM runs JOIN days USING (station_id) WHERE days.date = runs.date + 1 AND is_over
)
SELECT station_id, count(*) AS n_days, count(*) FILTER (is_over) AS n_days_over,
       (SELECT coalesce(max(length), 0) FROM runs WHERE runs.station_id = days.station_id)
           AS longest_run,
       max(mean) AS worst_day_avg
FROM days GROUP BY station_id
