WITH stuck AS (
    WITH days AS (
        SELECT station_id, timestamp::DATE AS date, measure, count(value) AS n,
               CASE WHEN count(DISTINCT value) = 1 THEN max(value) END AS stuck_at
        FROM measure_values JOIN prepared USING (reading_id, station_id)
        WHERE timestamp IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY station_id, measure ORDER BY date)
                  - row_number() OVER (PARTITION BY station_id, measure, stuck_at ORDER BY date) AS run
        FROM days
    )
    SELECT * EXCLUDE (run) FROM runs WHERE stuck_at IS NOT NULL
    QUALIFY sum(n) OVER (PARTITION BY station_id, measure, stuck_at, run) >= 10
),
outages AS (
    SELECT station_id, timestamp AS last_seen,
           lead(timestamp) OVER (PARTITION BY station_id ORDER BY timestamp) AS next_seen,
           date_diff('second', last_seen, coalesce(next_seen, max(timestamp) OVER ())) AS silent_seconds
    FROM prepared WHERE station_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY silent_seconds > 12 * 3600
),
judged AS (
    SELECT station_id, pm25, CASE
        WHEN station_id IS NULL OR timestamp IS NULL OR (pm25 > 0 AND pm25 < 1000) IS NOT TRUE
            THEN 'unusable'
        WHEN reading_id > min(reading_id) OVER (
            PARTITION BY timestamp, station_id, line_id, co2, pm25, noise, humidity, temperature,
                         weather, passengers, event
        ) THEN 'resent'
        WHEN EXISTS (
            FROM stuck
            WHERE station_id = own.station_id AND date = own.timestamp::DATE AND measure = 'pm25'
        ) THEN 'stuck'
        ELSE 'trusted' END AS status
    FROM prepared own
),
stations AS (
    SELECT station_id, count(*) AS n_rows,
           count(*) FILTER (status = 'unusable') AS n_unusable,
           count(*) FILTER (status = 'resent') AS n_resent,
           count(*) FILTER (status = 'stuck') AS n_stuck,
           count(*) FILTER (status = 'trusted') AS n_trusted,
           avg(pm25) FILTER (status = 'trusted') AS pm25_avg
    FROM judged GROUP BY station_id
)
SELECT stations.* EXCLUDE (pm25_avg), coalesce(n, 0) AS n_outages,
       coalesce(seconds, 0)::BIGINT AS silent_seconds, pm25_avg,
       CASE WHEN n_trusted > 0
            THEN row_number() OVER (ORDER BY round(pm25_avg, 6) DESC NULLS LAST, station_id)
       END AS trusted_rank
FROM stations LEFT JOIN (
    SELECT station_id, count(*) AS n, sum(silent_seconds) AS seconds FROM outages GROUP BY ALL
) USING (station_id)
