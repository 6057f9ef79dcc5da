WITH RECURSIVE links AS (
    SELECT unnest([src, dst]) AS a, unnest([dst, src]) AS b
    FROM correlated_edges WHERE round(corr, 6) >= 0.7
),
linked(id, other) AS (
    SELECT id, id FROM vertices UNION SELECT id, b FROM linked JOIN links ON a = other
)
SELECT id, min(other) AS cluster, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM linked GROUP BY id
