SELECT date, count(*) FILTER (origin = 'raw') AS n_history, count(*) FILTER (origin = 'feed') AS n_feed,
       count(DISTINCT delivery_no) AS n_deliveries, avg(pm25) AS pm25_avg
FROM cleaned GROUP BY date
