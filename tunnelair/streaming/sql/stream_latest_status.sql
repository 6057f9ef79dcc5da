SELECT station_id, record_id, timestamp, line_id, pm25,
       CASE WHEN pm25 < 25 THEN 'Low' WHEN pm25 < 60 THEN 'Moderate' ELSE 'High' END AS band
FROM clean_feed
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY timestamp DESC, record_id DESC) = 1
