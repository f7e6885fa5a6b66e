"""Column expressions shared by operators: text, hashing and rounding."""
