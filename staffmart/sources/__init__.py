"""Data sources and sinks: CSV files, Parquet directories, catalogs and JDBC."""
