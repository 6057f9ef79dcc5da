SELECT rush_hour, temp_bin, is_weekend, is_holiday, count(*) AS n_rows, avg(pm25) AS pm25_avg,
       avg(pm25_log) AS pm25_log_avg, avg(co2) FILTER (isfinite(co2)) AS co2_avg
FROM clean_raw GROUP BY ALL
