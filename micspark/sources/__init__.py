"""Data sources and sinks: services, request logs, raw files, tables and reports."""
