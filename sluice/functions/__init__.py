"""Column expressions shared by the operators: tokenising, parsing, hashing."""
