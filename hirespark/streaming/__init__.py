"""Structured Streaming jobs over insert batches and landing files."""
