"""Data sources and sinks, each addressed by a Hadoop-compatible URI."""
