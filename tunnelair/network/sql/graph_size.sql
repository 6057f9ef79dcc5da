SELECT count(DISTINCT id) AS n_vertices, count(DISTINCT line_id) AS n_lines,
       (SELECT count(*) FROM edges) AS n_edges
FROM stops
