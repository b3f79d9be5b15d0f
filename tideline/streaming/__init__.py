"""Continuous loads with Structured Streaming. Each updates a committed table with exactly-once semantics."""
