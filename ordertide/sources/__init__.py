"""Data sources and sinks: topics, tables, text files and scratch storage."""
