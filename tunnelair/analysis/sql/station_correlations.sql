SELECT v.station_id, measure, count(pm25 + value) AS n_pairs, nullif(corr(pm25, value), 'NaN') AS corr
FROM measure_values v JOIN measured USING (reading_id)
WHERE v.station_id IS NOT NULL AND measure <> 'pm25' GROUP BY ALL
