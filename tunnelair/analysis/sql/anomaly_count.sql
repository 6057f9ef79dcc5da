SELECT threshold, (SELECT count(*) FROM measured WHERE pm25 > threshold) AS n_anomalies FROM norms
