SELECT *, 'same_line' AS attr FROM edges
