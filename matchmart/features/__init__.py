"""Team and player features computed from played matches."""
