SELECT record_id, delivery_no, timestamp, station_id, line_id, co2, pm25, noise, humidity,
       temperature, weather, passengers, event
FROM clean_feed
QUALIFY row_number() OVER (
    PARTITION BY timestamp, station_id, line_id, co2, pm25, noise, humidity, temperature, weather,
                 passengers, event
    ORDER BY delivery_no, record_id
) = 1
