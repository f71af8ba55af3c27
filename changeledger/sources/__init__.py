"""Readers for feeds and landed files, and crash-safe table storage."""
