"""Batch reports on the shop's historical data. Each takes a SparkSession and a data directory."""
