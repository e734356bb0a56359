"""Column expressions for cleaning and parsing individual values."""
