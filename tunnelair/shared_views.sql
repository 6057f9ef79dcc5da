WITH RECURSIVE
-- Both text tables, typed by the cleaning rules.
texts AS NOT MATERIALIZED (
    SELECT 'raw' AS origin, * FROM readings_raw
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM readings_feed
),
typed_texts AS NOT MATERIALIZED (
    SELECT
        origin, record_id, delivery_no, texts AS source,
        CASE WHEN regexp_full_match(timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                  AND NOT contains(timestamp, '0000')
             THEN try_strptime(timestamp, ['%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) END AS timestamp,
        trim(station, ' ') AS station_id,
        trim(line, ' ') AS line_id,
        [
            CASE WHEN regexp_full_match(text, ' *([+-]?((\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?|Infinity)|NaN) *')
                 THEN TRY_CAST(replace(text, ',', '.') AS DOUBLE) END
            FOR text IN [texts.co2, texts.pm25, texts.noise_db, texts.humidity, texts.temperature]
        ] AS numbers,
        numbers[1] AS co2, numbers[2] AS pm25, numbers[3] AS noise,
        numbers[4] AS humidity, numbers[5] AS temperature,
        coalesce(trim(weather, ' '), 'unknown') AS weather,
        TRY_CAST(regexp_extract(passenger_traffic, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS passengers,
        coalesce(trim(event, ' '), 'none') AS event
    FROM texts
),
cleaned AS NOT MATERIALIZED (
    SELECT
        * EXCLUDE (numbers),
        timestamp::DATE AS date,
        hour(timestamp)::INT AS hour,
        isodow(timestamp)::INT AS day_of_week,
        month(timestamp)::INT AS month,
        (day_of_week >= 6)::INT AS is_weekend,
        (event = 'holiday')::INT AS is_holiday,
        CASE WHEN hour BETWEEN 7 AND 10 THEN 'morning'
             WHEN hour BETWEEN 17 AND 20 THEN 'evening' ELSE 'none' END AS rush_hour,
        CASE WHEN temperature < 5 THEN 'cold' WHEN temperature < 20 THEN 'mild'
             WHEN temperature < 35 THEN 'warm' ELSE 'hot' END AS temp_bin,
        ln(pm25) AS pm25_log
    FROM typed_texts
    WHERE timestamp IS NOT NULL AND station_id IS NOT NULL AND pm25 > 0 AND pm25 < 1000
),
clean_raw AS (FROM cleaned WHERE origin = 'raw'),
clean_feed AS (FROM cleaned WHERE origin = 'feed'),
timed_feed AS (
    SELECT delivery_no, source.station AS station, timestamp,
           time_bucket(INTERVAL 10 MINUTE, timestamp) AS window_start,
           CASE WHEN isfinite(pm25) THEN pm25 END AS pm25
    FROM typed_texts
    WHERE origin = 'feed' AND timestamp IS NOT NULL
),

-- The typed readings: as they are, with only finite measures, and only the complete ones.
prepared AS (
    SELECT
        reading_id,
        CASE WHEN regexp_full_match(r.timestamp, '\d\d/\d\d/\d{4} \d\d:\d\d|\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                  AND NOT contains(r.timestamp, '0000')
             THEN try_strptime(r.timestamp, ['%d/%m/%Y %H:%M', '%Y-%m-%d %H:%M:%S']) END AS timestamp,
        station AS station_id, line AS line_id, co2, pm25, noise_db AS noise, humidity, temperature,
        weather, passenger_traffic AS passengers, event,
        coalesce(
            (r.timestamp || station || line || weather || event) IS NOT NULL
            AND passenger_traffic IS NOT NULL AND isfinite(co2) AND isfinite(pm25)
            AND isfinite(noise_db) AND isfinite(humidity) AND isfinite(temperature),
            false
        ) AS is_whole
    FROM readings r
),
measured AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(co2) THEN co2 END AS co2,
        CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
        CASE WHEN isfinite(noise) THEN noise END AS noise,
        CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
        CASE WHEN isfinite(temperature) THEN temperature END AS temperature
    ),
    CASE WHEN hour(timestamp) IN (7, 8, 9, 17, 18, 19) THEN 'rush' ELSE 'normal' END AS rush_hour
    FROM prepared
),
measure_values AS (
    SELECT reading_id, station_id,
           unnest(['pm25', 'co2', 'noise', 'humidity', 'temperature', 'passengers']) AS measure,
           unnest([pm25, co2, noise, humidity, temperature, passengers]) AS value
    FROM measured
),
measure_correlations AS (
    SELECT measure_a, measure_b, count(x + y) AS n_pairs, nullif(corr(x, y), 'NaN') AS corr,
           nullif(corr(coalesce(x, 0), coalesce(y, 0)), 'NaN') AS corr_zero_filled
    FROM (
        SELECT measure_a, unnest(names) AS measure_b
        FROM (
            SELECT ['pm25', 'co2', 'noise', 'humidity', 'temperature', 'passengers'] AS names,
                   unnest(names) AS measure_a
        )
    )
    LEFT JOIN (
        SELECT a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y
        FROM measure_values a JOIN measure_values b USING (reading_id)
    ) USING (measure_a, measure_b)
    GROUP BY measure_a, measure_b
),
timed_pm25 AS (
    FROM measured WHERE station_id IS NOT NULL AND pm25 IS NOT NULL AND timestamp IS NOT NULL
),
norms AS (
    SELECT avg(pm25) AS pm25_mean, stddev_samp(pm25) AS pm25_sd,
           avg(co2) AS co2_mean, stddev_samp(co2) AS co2_sd,
           avg(noise) AS noise_mean, stddev_samp(noise) AS noise_sd,
           CASE WHEN pm25_sd = 0 THEN max(pm25) ELSE pm25_mean + 3 * pm25_sd END AS threshold
    FROM measured
),
indexed AS (
    SELECT measured.*,
           0.5 * (pm25 - pm25_mean) / nullif(pm25_sd, 0) + 0.3 * (co2 - co2_mean) / nullif(co2_sd, 0)
           + 0.2 * (noise - noise_mean) / nullif(noise_sd, 0) AS global_index
    FROM measured, norms
),
station_profiles AS (
    SELECT station_id, count(*) AS n_rows, avg(pm25) AS pm25_avg, max(pm25) AS pm25_max,
           avg(co2) AS co2_avg, avg(noise) AS noise_avg,
           row_number() OVER (ORDER BY round(avg(pm25), 6) DESC NULLS LAST, station_id NULLS LAST)
               AS polluter_rank
    FROM measured GROUP BY station_id
),
complete AS (SELECT * EXCLUDE (is_whole) FROM prepared WHERE is_whole AND timestamp IS NOT NULL),
lagged AS (
    SELECT *, lag(pm25, 1, 0.0) OVER w AS pm25_lag1, lag(pm25, 2, 0.0) OVER w AS pm25_lag2
    FROM complete
    WINDOW w AS (PARTITION BY station_id ORDER BY timestamp, reading_id)
),
vocabulary AS (
    SELECT feature, label, count(*) AS n,
           (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, label) - 1)::INT AS idx
    FROM (
        SELECT unnest(['station', 'line', 'weather', 'event']) AS feature,
               unnest([station_id, line_id, weather, event]) AS label
        FROM complete
    )
    GROUP BY feature, label
),

-- The network, with every edge written out.
vertex_rows AS (
    SELECT *, TRY_CAST(station_id[4:] AS BIGINT) AS id
    FROM prepared WHERE is_whole AND regexp_full_match(station_id, 'ST_\d{1,18}')
),
vertices AS (
    SELECT id, min(station_id) AS name, avg(pm25) AS pm25_avg, avg(co2) AS co2_avg,
           avg(passengers) AS passengers_avg
    FROM vertex_rows GROUP BY id
),
stops AS (SELECT DISTINCT id, line_id FROM vertex_rows),
edges AS (
    SELECT a.id AS src, b.id AS dst, line_id
    FROM stops a JOIN stops b USING (line_id) WHERE a.id < b.id
),
two_way_edges AS (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges),
neighbour_means AS (
    SELECT dst AS id, avg(pm25_avg) FILTER (src < dst) AS neighbour_pm25_avg,
           avg(pm25_avg) AS both_ways_pm25_avg
    FROM two_way_edges JOIN vertices ON vertices.id = src GROUP BY dst
),
reachable(id, other) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT id, dst FROM reachable JOIN two_way_edges ON src = other
),
components AS (SELECT id, min(other) AS component FROM reachable GROUP BY id),
daily_means AS (
    SELECT id, timestamp::DATE AS date, avg(pm25) AS pm25_avg
    FROM vertex_rows WHERE timestamp IS NOT NULL GROUP BY ALL
),
correlated_edges AS (
    SELECT src, dst, count(*) AS n_days,
           CASE WHEN count(DISTINCT round(a.pm25_avg, 6)) > 1 AND count(DISTINCT round(b.pm25_avg, 6)) > 1
                THEN corr(a.pm25_avg, b.pm25_avg) END AS corr
    FROM (SELECT DISTINCT src, dst FROM edges)
    JOIN daily_means a ON a.id = src
    JOIN daily_means b ON b.id = dst AND b.date = a.date
    GROUP BY src, dst HAVING count(*) >= 10
)
