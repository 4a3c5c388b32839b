"""Column expressions: scalar arithmetic, deterministic random sampling and tensor functions."""
