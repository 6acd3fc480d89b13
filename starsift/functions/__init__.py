"""Column expressions for comma-separated lists, timestamp strings and free text in review data."""
