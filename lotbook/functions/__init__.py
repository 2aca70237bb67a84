"""Column expressions for text, exact arithmetic, calendar months and spreadsheet cells."""
