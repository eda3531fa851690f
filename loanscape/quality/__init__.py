"""Data quality checks that report findings without modifying the data."""
