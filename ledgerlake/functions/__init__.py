"""Column expressions: parsing of amounts, dates, JSON field text and names."""
