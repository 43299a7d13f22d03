"""Column expressions for numbers, strings and timezone-naive timestamps."""
