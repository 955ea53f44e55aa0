"""Table operators. Each takes and returns DataFrames and is independent of any specific system's schema."""
