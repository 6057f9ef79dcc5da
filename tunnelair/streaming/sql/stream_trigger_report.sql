WITH revisions AS (
    SELECT touched.*, count(pm25) AS n, avg(pm25) AS avg_pm25
    FROM (SELECT DISTINCT delivery_no, station, window_start FROM timed_feed) touched
    JOIN timed_feed so_far
      ON so_far.station IS NOT DISTINCT FROM touched.station
     AND so_far.window_start = touched.window_start AND so_far.delivery_no <= touched.delivery_no
    GROUP BY ALL
),
touched AS (
    SELECT *, delivery_no = min(delivery_no) OVER (PARTITION BY station, window_start) AS is_new,
           n > 0 AND 1 = row_number() OVER (
               PARTITION BY delivery_no
               ORDER BY round(avg_pm25, 6) DESC NULLS LAST, window_start, station NULLS LAST
           ) AS is_top
    FROM revisions
),
deliveries AS (
    SELECT delivery_no, count(*) AS rows_read, count(timestamp) AS rows_used
    FROM typed_texts WHERE origin = 'feed' GROUP BY ALL
)
SELECT delivery_no, rows_read, rows_used, count(*) FILTER (is_new) AS windows_new,
       count(*) FILTER (NOT is_new) AS windows_revised,
       (sum(windows_new) OVER (ORDER BY delivery_no))::BIGINT AS windows_total,
       max(station) FILTER (is_top) AS top_station,
       max(window_start) FILTER (is_top) AS top_window_start,
       max(avg_pm25) FILTER (is_top) AS top_avg_pm25
FROM deliveries LEFT JOIN touched USING (delivery_no)
GROUP BY delivery_no, rows_read, rows_used
