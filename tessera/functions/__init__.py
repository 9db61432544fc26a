"""Column functions: text splitting and parsing, casts and null handling."""
