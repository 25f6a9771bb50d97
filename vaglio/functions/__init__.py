"""Column expressions: tolerant casts and derived features."""
