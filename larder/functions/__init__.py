"""Column expressions: dates, calendar attributes and feed JSON."""
