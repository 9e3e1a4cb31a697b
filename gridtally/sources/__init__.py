"""Storage I/O: explicit schemas, the append-only data lake, published tables and scratch space."""
