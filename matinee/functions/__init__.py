"""Column expressions for text casing, rounding and strict type parsing."""
