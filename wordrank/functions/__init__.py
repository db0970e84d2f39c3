"""Column expressions shared by the operators: tokens, count lines, paths, time buckets."""
