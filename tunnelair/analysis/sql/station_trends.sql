WITH days AS (
    SELECT station_id, timestamp::DATE AS date, avg(pm25) AS mean FROM timed_pm25 GROUP BY ALL
),
pairs AS (
    SELECT a.station_id, a.date,
           if(abs(b.mean - a.mean) < 1e-6, 0, b.mean - a.mean) / (b.date - a.date) AS slope
    FROM days a LEFT JOIN days b ON a.station_id = b.station_id AND a.date < b.date
)
SELECT station_id, count(DISTINCT date) AS n_days, count(*) FILTER (slope > 0) AS n_rising,
       count(*) FILTER (slope < 0) AS n_falling, median(slope) AS slope_per_day,
       (n_rising - n_falling) / nullif(count(slope), 0) AS consistency
FROM pairs GROUP BY station_id
