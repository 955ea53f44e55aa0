"""Folders and Parquet tables that persist job data across steps, batches and restarts."""
