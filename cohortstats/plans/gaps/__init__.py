"""Missing value patterns, alternative imputation methods, and sensitivity to the choice of method."""
