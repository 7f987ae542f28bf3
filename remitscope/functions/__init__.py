"""Column expressions for text comparison, parsing, monetary arithmetic and amount validation."""
