SELECT id, name, pm25_avg, neighbour_pm25_avg, both_ways_pm25_avg,
       row_number() OVER (ORDER BY round(neighbour_pm25_avg, 6) DESC, id) AS neighbour_rank
FROM vertices JOIN neighbour_means USING (id) WHERE neighbour_pm25_avg IS NOT NULL
