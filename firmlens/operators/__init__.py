"""DataFrame-in, DataFrame-out operators grouped by domain; they never collect rows or read the clock."""
