"""End-to-end jobs built from the sources, operators and sinks."""
