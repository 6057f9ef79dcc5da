SELECT line_id, time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start, count(*) AS n,
       avg(global_index) AS index_avg, max(global_index) AS index_max
FROM (
    SELECT *, 0.5 * (pm25 - pm25_mean) / nullif(pm25_sd, 0) + 0.3 * (co2 - co2_mean) / nullif(co2_sd, 0)
              + 0.2 * (noise - noise_mean) / nullif(noise_sd, 0) AS global_index
    FROM clean_feed, norms
)
WHERE isfinite(global_index) GROUP BY ALL
