"""Readers and writers for Parquet tables, CSV files, the paginated API and JDBC databases."""
