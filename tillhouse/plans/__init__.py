"""End-to-end pipelines over historical shop data. Each takes a SparkSession and a data directory."""
