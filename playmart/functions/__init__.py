"""Column expressions. Results are independent of the session time zone and row order."""
