"""Column expressions: payload codec, forest scoring, hashing."""
