"""Sources and sinks: stored tables, topics, output tables and databases."""
