"""Column expressions: money, posting lines, fiscal periods and text."""
