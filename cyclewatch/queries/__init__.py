"""Predefined queries over a plant's tables. Each takes a SparkSession and the folder containing the tables."""
