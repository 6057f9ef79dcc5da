SELECT reading_id, pm25, co2, noise, humidity, temperature, passengers,
       hour(timestamp)::INT AS hour, dayofweek(timestamp)::INT + 1 AS day_of_week,
       month(timestamp)::INT AS month, pm25_lag1, pm25_lag2,
       (hour IN (7, 8, 9, 17, 18, 19))::INT AS rush_hour, (event <> 'none')::INT AS is_event,
       (SELECT idx FROM vocabulary WHERE feature = 'station' AND label = station_id) AS station_idx,
       (SELECT idx FROM vocabulary WHERE feature = 'line' AND label = line_id) AS line_idx,
       (SELECT idx FROM vocabulary WHERE feature = 'weather' AND label = weather) AS weather_idx,
       (SELECT idx FROM vocabulary WHERE feature = 'event' AND label = event) AS event_idx
FROM lagged
