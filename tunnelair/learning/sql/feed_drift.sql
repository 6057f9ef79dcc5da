SELECT delivery_no, measure, count(value) AS n, (avg(value) - mean) / unit AS mean_shift,
       stddev_samp(value) / unit AS spread_ratio,
       CASE WHEN unit > 0 THEN count(*) FILTER (abs(value - mean) > 3 * unit) END AS n_far
FROM (
    SELECT delivery_no,
           unnest(['pm25', 'co2', 'noise', 'humidity', 'temperature', 'passengers']) AS measure,
           unnest([
               CASE WHEN isfinite(x) THEN x END
               FOR x IN [pm25, co2, noise, humidity, temperature, passengers]
           ]) AS value
    FROM clean_feed
)
LEFT JOIN (
    SELECT measure, avg(value) AS mean, nullif(stddev_samp(value), 0) AS unit
    FROM measure_values SEMI JOIN complete USING (reading_id) GROUP BY measure
) USING (measure)
GROUP BY delivery_no, measure, mean, unit
