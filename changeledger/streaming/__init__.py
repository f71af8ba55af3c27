"""Structured Streaming jobs that read feed files from landing folders."""
