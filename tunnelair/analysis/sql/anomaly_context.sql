SELECT event, weather, rush_hour, count(*) AS n, count(*) FILTER (pm25 > threshold) AS n_anomalies,
       n_anomalies / n AS anomaly_rate
FROM measured, norms WHERE pm25 IS NOT NULL GROUP BY event, weather, rush_hour
