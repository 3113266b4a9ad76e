"""Sources and sinks: data directories, topics, catalog tables and scratch storage."""
