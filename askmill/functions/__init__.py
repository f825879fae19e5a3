"""Column expressions for parsing and transforming question data."""
