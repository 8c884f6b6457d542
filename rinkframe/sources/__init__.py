"""Reading stored tables and landed responses; writing sinks."""
