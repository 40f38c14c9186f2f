"""Sources and sinks. All paths accept any Hadoop-compatible URI."""
