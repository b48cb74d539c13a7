"""Data sources and sinks: feed tables, raw file directories and stored tables."""
