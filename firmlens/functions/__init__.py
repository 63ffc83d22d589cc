"""Column expressions shared by the operators (dates, tolerant keys, hashing, exact sums)."""
