"""Column expressions: field parsing, text rendering, row keys and letters."""
