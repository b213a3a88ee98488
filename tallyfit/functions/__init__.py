"""Column expressions: parsing, tag lists, CSV fields, dates and vector arithmetic."""
