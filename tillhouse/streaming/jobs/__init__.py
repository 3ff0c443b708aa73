"""Streaming jobs, grouped by domain. Jobs exchange data only through topics and tables."""
