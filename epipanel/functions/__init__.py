"""Column expressions for parsing and for row-level or window calculations."""
