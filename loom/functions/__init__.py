"""Column expressions: tokens, case folding, pattern deletion, report rendering, UTC calendar."""
