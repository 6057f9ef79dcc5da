WITH hourly AS (
    SELECT id, date_trunc('hour', timestamp) AS hour_start, avg(pm25) AS pm25_avg
    FROM vertex_rows WHERE timestamp IS NOT NULL GROUP BY ALL
)
SELECT own.*, count(other.id) AS n_edges, avg(other.pm25_avg) AS neighbour_pm25_avg
FROM hourly own
LEFT JOIN two_way_edges ON src = own.id
LEFT JOIN hourly other ON other.id = dst AND other.hour_start = own.hour_start
GROUP BY ALL
