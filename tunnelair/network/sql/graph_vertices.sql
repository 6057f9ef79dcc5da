SELECT *, (SELECT count(*) FROM stops WHERE stops.id = v.id) AS n_lines,
       (SELECT count(*) FROM edges WHERE dst = v.id) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = v.id) AS out_degree
FROM vertices v
