"""Storage backends: Parquet tables, the Spark catalog, a JDBC database and shared scratch space."""
