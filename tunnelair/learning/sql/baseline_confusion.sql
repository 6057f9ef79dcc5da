WITH bands(name, low, high) AS (
    VALUES ('Low', '-inf'::DOUBLE, 25), ('Moderate', 25, 60), ('High', 60, 'inf'::DOUBLE)
)
SELECT a.name AS actual_bin, p.name AS pred_bin,
       (SELECT count(*) FROM lagged
        WHERE pm25 >= a.low AND pm25 < a.high AND pm25_lag1 >= p.low AND pm25_lag1 < p.high) AS n
FROM bands a, bands p
