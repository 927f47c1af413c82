"""Column expressions for strict text and JSON parsing, time-zone-independent time arithmetic and vectors."""
