"""Data sinks: database inserts, CSV exports, time-partitioned extracts and the event log."""
