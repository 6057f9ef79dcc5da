WITH fronts AS (
    SELECT delivery_no,
           (SELECT max(timestamp) FROM timed_feed t WHERE t.delivery_no < d.delivery_no) AS newest_before
    FROM (SELECT DISTINCT delivery_no FROM readings_feed) d
)
SELECT delivery_no, count(*) AS n_rows, count(timestamp) AS n_timed, newest_before,
       count(*) FILTER (behind > 0) AS n_behind, count(*) FILTER (behind > 600) AS n_over_10,
       count(*) FILTER (behind > 1800) AS n_over_30, count(*) FILTER (behind > 7200) AS n_over_120,
       greatest(max(behind), 0) AS max_behind_seconds
FROM (SELECT *, date_diff('second', timestamp, newest_before) AS behind
      FROM typed_texts JOIN fronts USING (delivery_no))
GROUP BY ALL
