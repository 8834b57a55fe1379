"""Column expressions shared by the operators: period keys, ranges and ratios."""
