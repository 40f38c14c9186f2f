"""Loading, profiling, validating, cleaning and scoring records."""
