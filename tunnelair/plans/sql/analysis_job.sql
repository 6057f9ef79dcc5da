SELECT 'rows' AS section, 'all' AS item, 'count' AS metric, count(*)::DOUBLE AS value FROM measured
UNION ALL
SELECT 'station', station_id, unnest(['pm25_avg', 'pm25_max', 'co2_avg', 'noise_avg']),
       unnest([pm25_avg, pm25_max, co2_avg, noise_avg])
FROM station_profiles WHERE polluter_rank <= 10
UNION ALL
SELECT 'hour', hour(timestamp)::VARCHAR, 'pm25_avg', avg(pm25) FROM measured GROUP BY 2
UNION ALL
SELECT 'event', event, 'pm25_avg', avg(pm25) FROM measured GROUP BY event
UNION ALL
SELECT 'rush_hour', rush_hour, 'pm25_avg', avg(pm25) FROM measured GROUP BY rush_hour
UNION ALL
SELECT 'corr', measure_a, measure_b, corr FROM measure_correlations
UNION ALL
SELECT 'moments', unnest(['pm25', 'co2', 'noise']), 'mean', unnest([pm25_mean, co2_mean, noise_mean])
FROM norms
UNION ALL
SELECT 'moments', unnest(['pm25', 'co2', 'noise']), 'stddev', unnest([pm25_sd, co2_sd, noise_sd])
FROM norms
UNION ALL
SELECT 'anomaly', 'pm25', 'count', count(*) FROM measured, norms WHERE pm25 > threshold
