SELECT station_id, count(*) AS n, avg(global_index) AS index_avg, max(global_index) AS index_max,
       row_number() OVER (ORDER BY round(avg(global_index), 6) DESC, station_id) AS index_rank
FROM indexed WHERE station_id IS NOT NULL AND global_index IS NOT NULL GROUP BY station_id
