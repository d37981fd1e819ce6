"""Column expressions shared by the operators (time buckets, register decoding, ordering)."""
