"""Column expressions shared by operators: text, keyed hashing, labels, metrics."""
