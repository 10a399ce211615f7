"""Column expressions shared by the operators: rounding, text, calendar, buckets."""
