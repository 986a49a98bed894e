"""Column expressions and supporting Arrow helpers."""
