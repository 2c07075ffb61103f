"""Jobs and reports: compositions of sources, operators and sinks."""
