"""Structured Streaming jobs that share their transformations with the batch jobs."""
