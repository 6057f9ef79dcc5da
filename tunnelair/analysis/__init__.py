"""Descriptive statistics: profiles, correlations, the pollution index and anomalies."""
