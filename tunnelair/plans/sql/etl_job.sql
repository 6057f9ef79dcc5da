SELECT timestamp, station_id, line_id, co2, pm25, noise, humidity, temperature, weather, passengers, event,
       source.station, source.line, source.noise_db, source.passenger_traffic,
       date, hour, day_of_week, month, is_weekend, is_holiday, rush_hour, temp_bin, pm25_log
FROM clean_raw
