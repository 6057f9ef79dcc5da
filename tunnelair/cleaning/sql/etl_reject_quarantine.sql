SELECT source.* EXCLUDE (origin, record_id, delivery_no),
       CASE WHEN t.timestamp IS NULL THEN 'bad_timestamp'
            WHEN t.station_id IS NULL THEN 'no_station'
            WHEN t.pm25 IS NULL OR isnan(t.pm25) THEN 'bad_pm25'
            WHEN t.pm25 <= 0 OR t.pm25 >= 1000 THEN 'pm25_out_of_range' END AS reason
FROM typed_texts t WHERE origin = 'raw' AND reason IS NOT NULL
