"""Model fitting. Rows are aggregated in Spark; only fixed-size statistics are collected to the driver."""
