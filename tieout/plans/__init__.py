"""Predefined jobs for the workforce migration.

Each job takes a SparkSession and the directory containing the input tables, and returns a DataFrame. Jobs that
write data use a new subdirectory of the cluster's shared directory unless ``output`` is specified.
"""
