"""Column expressions: parsing, calendar, order rules and metrics."""
