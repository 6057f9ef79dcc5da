SELECT reading_id, timestamp, cutoff, CASE WHEN timestamp <= cutoff THEN 'train' ELSE 'test' END AS split
FROM complete, (
    SELECT min(timestamp) AS cutoff
    FROM (FROM complete QUALIFY 5 * count(*) OVER (ORDER BY timestamp) >= 4 * count(*) OVER ())
)
