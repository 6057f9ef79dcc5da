SELECT CASE grouping(station_id) WHEN 1 THEN 'all' ELSE 'station' END AS scope, station_id, count(*) AS n,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       CASE WHEN min(pm25) < max(pm25) THEN 1 - avg(error * error) / var_pop(pm25) END AS r2,
       100 * avg(abs(error / nullif(pm25, 0))) AS mape
FROM (SELECT *, pm25 - pm25_lag1 AS error FROM lagged) GROUP BY ROLLUP (station_id)
