"""Streaming jobs, backfilled from the archived feeds."""
