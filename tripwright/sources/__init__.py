"""Readers and writers: the project tables, delivery CSV files, Parquet
staging outputs, JDBC warehouse tables and synthetic deliveries."""
