"""Warehouse backends for Parquet and relational databases. Both commit rows and the cursor atomically."""
