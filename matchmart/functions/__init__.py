"""Column expressions for lenient parsing, UTC time arithmetic, file paths and classification."""
