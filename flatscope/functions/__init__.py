"""Column functions: labels, dates, unit prices and exact rounding."""
