SELECT station_id, timestamp AS last_seen,
       lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS next_seen,
       date_diff('second', last_seen, coalesce(next_seen, max(timestamp) OVER ())) AS silent_seconds
FROM prepared WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
QUALIFY silent_seconds > 12 * 3600
