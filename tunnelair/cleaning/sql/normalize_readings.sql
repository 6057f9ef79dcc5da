SELECT timestamp, station_id, line_id, co2, pm25, noise, humidity, temperature, weather, passengers, event
FROM typed_texts WHERE origin = 'raw'
