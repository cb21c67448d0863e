"""Column expressions shared by the operators: labels, text, numbers, hashing."""
