"""Sources and sinks: segment tables on Parquet, batch files, JDBC databases."""
