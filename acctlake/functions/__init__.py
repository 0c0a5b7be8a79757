"""Column expressions: collation helpers and scalar formulas."""
