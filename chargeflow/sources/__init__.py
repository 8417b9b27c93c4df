"""Sources and sinks: landing folders, snapshot files, the REST feed and tables."""
