"""Column expressions shared by the operators: JSON checks, numbers and time."""
