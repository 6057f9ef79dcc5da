SELECT reading_id, station_id, timestamp, pm25, pm25_lag1, pm25_lag2 FROM lagged
