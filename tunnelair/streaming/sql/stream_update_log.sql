SELECT touched.*, count(pm25) AS n, avg(pm25) AS avg_pm25
FROM (SELECT DISTINCT delivery_no, station, window_start FROM timed_feed) touched
JOIN timed_feed so_far
  ON so_far.station IS NOT DISTINCT FROM touched.station
 AND so_far.window_start = touched.window_start AND so_far.delivery_no <= touched.delivery_no
GROUP BY ALL
