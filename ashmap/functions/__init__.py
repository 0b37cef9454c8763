"""Column expressions: geodesy, time, normalisation and seeded hashing."""
