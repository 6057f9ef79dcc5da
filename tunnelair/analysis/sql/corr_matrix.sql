SELECT * FROM measure_correlations
