"""Column expressions for dates, fiscal periods and financial metrics."""
