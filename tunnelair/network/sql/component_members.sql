SELECT component, count(*) AS n_stations,
       (SELECT count(DISTINCT line_id) FROM stops JOIN components k USING (id)
        WHERE k.component = c.component) AS n_lines,
       (SELECT count(*) FROM edges JOIN components k ON k.id = src
        WHERE k.component = c.component) AS n_edges,
       string_agg(name, ', ' ORDER BY name) AS members
FROM vertices JOIN components c USING (id) GROUP BY component
