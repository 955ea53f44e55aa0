"""Column expressions for string normalization, mapping rules, row hashes and reconciliation statuses."""
