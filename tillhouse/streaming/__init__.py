"""The warehouse's Structured Streaming jobs and their runtime."""
