"""Exact and approximate measurement distributions, and record sampling."""
