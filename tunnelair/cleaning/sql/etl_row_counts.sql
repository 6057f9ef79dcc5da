SELECT CASE WHEN timestamp IS NULL THEN 'bad_timestamp'
            WHEN station_id IS NULL THEN 'no_station'
            WHEN pm25 IS NULL OR isnan(pm25) THEN 'bad_pm25'
            WHEN pm25 <= 0 OR pm25 >= 1000 THEN 'pm25_out_of_range'
            ELSE 'clean' END AS outcome,
       count(*) AS n_rows
FROM typed_texts WHERE origin = 'raw' GROUP BY outcome
