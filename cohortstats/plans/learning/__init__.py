"""Machine learning models trained on the study records."""
