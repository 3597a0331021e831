"""Batch jobs. Each takes a SparkSession and the input directory, and returns its result as a DataFrame."""
