WITH RECURSIVE reached(id, hops, hotspot_id) USING KEY (id) AS (
    (SELECT id, 0, id FROM vertices ORDER BY round(pm25_avg, 6) DESC, id LIMIT 10)
    UNION ALL
    SELECT dst, min(hops) + 1, min(hotspot_id)
    FROM reached JOIN two_way_edges ON src = reached.id
    WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst
)
SELECT id, pm25_avg, hops, hotspot_id FROM vertices LEFT JOIN reached USING (id)
