SELECT station_id, count(*) AS n_rows,
       count(*) - count(pm25) AS n_no_pm25, count(*) - count(co2) AS n_no_co2,
       count(*) - count(noise) AS n_no_noise, count(*) - count(timestamp) AS n_bad_time,
       count(*) FILTER (is_whole) AS n_without_gaps,
       count(timestamp) FILTER (is_whole) AS n_complete, n_complete / n_rows AS complete_share
FROM measured GROUP BY station_id
