"""Structured Streaming drivers that run the batch operators on every micro-batch."""
