"""Data sources and sinks: XML drop folders, Parquet tables and JDBC databases."""
