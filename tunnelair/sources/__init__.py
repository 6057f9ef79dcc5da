"""Sources and sinks for readings: schemas, Parquet tables, CSV files and directories."""
