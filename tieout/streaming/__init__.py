"""Streaming audits for migrations that are still in progress."""
