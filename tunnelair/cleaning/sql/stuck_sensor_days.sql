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
