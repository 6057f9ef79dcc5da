SELECT record_id, station_id, timestamp, pm25, threshold FROM clean_feed, norms WHERE pm25 > threshold
