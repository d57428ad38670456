"""Jobs: complete queries that read a folder of parquet tables and return a DataFrame."""
