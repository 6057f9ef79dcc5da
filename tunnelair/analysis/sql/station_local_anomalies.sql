SELECT reading_id, station_id, pm25, station_mean, station_stddev,
       (pm25 - station_mean) / station_stddev AS z_score
FROM measured JOIN (
    SELECT station_id, avg(pm25) AS station_mean, stddev_samp(pm25) AS station_stddev
    FROM measured GROUP BY station_id HAVING count(DISTINCT pm25) > 1
) USING (station_id)
WHERE pm25 > station_mean + 3 * station_stddev
