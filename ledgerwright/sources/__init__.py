"""Readers and writers for Parquet, versioned tables, text feeds, SQL and JDBC."""
