"""Column expressions: time text parsing, epoch arithmetic, geodesy, finiteness."""
