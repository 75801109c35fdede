"""Column expressions shared by the operators: text typing, white space, dates."""
