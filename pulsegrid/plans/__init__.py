"""Runnable jobs. Each takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected to the Spark driver."""
