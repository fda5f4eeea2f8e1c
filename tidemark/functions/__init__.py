"""Column -> Column functions over strings, dates, numbers, arrays, maps and JSON."""
