SELECT *, CASE WHEN id IS NULL THEN 'invalid'
               WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'collision' ELSE 'ok' END AS status
FROM (
    SELECT station AS station_id, TRY_CAST(regexp_extract(station, '^ST_(\d{1,18})$', 1) AS BIGINT) AS id,
           count(*) AS n_rows
    FROM readings GROUP BY station
)
