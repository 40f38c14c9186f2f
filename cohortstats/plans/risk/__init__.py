"""Evaluation of the risk score and its factors against the diagnoses."""
