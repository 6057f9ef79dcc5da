SELECT event, count(*) AS n_rows, avg(pm25) AS pm25_avg FROM measured GROUP BY event
