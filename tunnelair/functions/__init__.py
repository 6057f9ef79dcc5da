"""Column expressions for parsing, date/time logic, labels, statistics and deterministic sampling."""
