SELECT weather, count(*) AS n_rows, avg(pm25) AS pm25_avg, avg(co2) AS co2_avg, avg(noise) AS noise_avg,
       nullif(corr(pm25, humidity), 'NaN') AS corr_humidity,
       nullif(corr(pm25, temperature), 'NaN') AS corr_temperature
FROM measured GROUP BY weather
