"""Column expressions shared by the operators: parsing, calendar parts, rounding."""
