SELECT * FROM correlated_edges
