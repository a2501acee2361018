"""Sources and sinks: data directories, topics and stored tables."""
