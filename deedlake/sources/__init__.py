"""Sources and sinks: stored extract tables, raw CSV files, the Parquet lake, the warehouse table
and the CSV mart exports."""
