"""Data sources: topics, stored tables, capture files and keyword files."""
