"""The warehouse models: raw table, staging dimensions and facts, marts and reports."""
