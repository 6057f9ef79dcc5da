SELECT id, name, pm25_avg, neighbour_pm25_avg
FROM vertices JOIN neighbour_means USING (id) WHERE neighbour_pm25_avg IS NOT NULL
ORDER BY round(neighbour_pm25_avg, 6) DESC, id LIMIT 10
