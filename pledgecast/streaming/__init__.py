"""Structured Streaming equivalents of the batch jobs. All streams are restartable."""
