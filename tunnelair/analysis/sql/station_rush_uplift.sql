SELECT station_id,
       count(*) FILTER (rush_hour = 'rush') AS n_rush, count(*) FILTER (rush_hour = 'normal') AS n_normal,
       avg(pm25) FILTER (rush_hour = 'rush') AS pm25_rush,
       avg(pm25) FILTER (rush_hour = 'normal') AS pm25_normal,
       pm25_rush / nullif(pm25_normal, 0) AS uplift
FROM measured WHERE station_id IS NOT NULL AND pm25 IS NOT NULL GROUP BY station_id
