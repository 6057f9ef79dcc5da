SELECT hour(timestamp)::INT AS hour, count(*) AS n_rows, avg(pm25) AS pm25_avg FROM measured GROUP BY ALL
