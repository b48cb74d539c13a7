"""Data quality checks and profiles that detect invalid, late or changing data before it reaches consumers."""
