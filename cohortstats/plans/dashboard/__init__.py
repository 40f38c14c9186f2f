"""The thirteen dashboard tables, their export, and the end-to-end pipeline from CSV files to report."""
