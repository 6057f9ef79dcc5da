"""Parsing and validation of raw readings, data-quality reports and cleaned table storage."""
