"""Sources and sinks for pin data. Paths may be on any Hadoop-compatible file system."""
