"""Column expressions and distributed running totals shared by the operators."""
