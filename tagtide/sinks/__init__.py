"""Data sinks: tables, search indexes and the console."""
