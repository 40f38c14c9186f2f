"""Per-site results, cross-site comparisons and site deliverables."""
