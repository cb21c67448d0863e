"""Sources and sinks: Parquet tables, CSV upload bodies, CSV files."""
