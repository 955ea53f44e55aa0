"""Readers for audit inputs: CSV exports, SQL files, databases and control sheets."""
