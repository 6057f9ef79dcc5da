WITH high AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS gap
    FROM clean_feed WHERE pm25 >= 60
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY station_id ORDER BY timestamp)
                  AS incident
    FROM high
)
SELECT station_id, min(timestamp) AS start_time, max(timestamp) AS last_time, count(*) AS n,
       max(pm25) AS pm25_max
FROM numbered GROUP BY station_id, incident
