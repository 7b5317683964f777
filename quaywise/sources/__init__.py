"""Sources and sinks: table readers, feed topics and the fixed feed schema."""
