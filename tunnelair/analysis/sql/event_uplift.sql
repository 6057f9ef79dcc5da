SELECT event, count(*) AS n, count(baseline) AS n_matched,
       avg(pm25) FILTER (baseline IS NOT NULL) AS pm25_avg, avg(baseline) AS baseline_avg,
       pm25_avg / nullif(baseline_avg, 0) AS uplift
FROM (
    SELECT *, avg(pm25) FILTER (event = 'none') OVER (PARTITION BY station_id, hour(timestamp)) AS baseline
    FROM timed_pm25
)
WHERE event <> 'none' GROUP BY event
