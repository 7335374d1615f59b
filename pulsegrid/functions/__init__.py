"""Column expressions shared by the operators: parsing, text rendering and vectors."""
