"""Column expressions: fields, periods, segments, sketches and Bloom hashing."""
