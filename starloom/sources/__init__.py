"""Data sources and sinks: extracts, CSV files, scratch tables and the warehouse."""
