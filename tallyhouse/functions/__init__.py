"""Column expressions: field parsing, calendar attributes and name normalization."""
