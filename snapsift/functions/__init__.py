"""Column expressions for raw JSON lines: parsing, years, dates and key removal."""
