"""Correlations and hypothesis tests beyond those on the dashboard."""
