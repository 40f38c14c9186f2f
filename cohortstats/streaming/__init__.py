"""Structured Streaming jobs, and the incrementally maintained tables that they share with batch runs."""
