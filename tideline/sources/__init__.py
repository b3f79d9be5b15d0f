"""Data sources: Parquet and CSV files, relational databases and the CRM."""
