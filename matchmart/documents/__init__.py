"""Match document schema and single-pass field extraction."""
