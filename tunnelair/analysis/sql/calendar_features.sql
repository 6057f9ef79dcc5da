SELECT * EXCLUDE (is_whole), timestamp::DATE AS date, hour(timestamp)::INT AS hour,
       dayofweek(timestamp)::INT + 1 AS day_of_week, month(timestamp)::INT AS month, 0 AS is_holiday
FROM prepared
