"""Models trained on replicated tables using Spark ML and DataFrame aggregations."""
