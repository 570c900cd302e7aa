"""Sources and sinks: declared schemas, checked table loads and published tables."""
