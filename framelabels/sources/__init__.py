"""Sources and sinks: typed table readers, CSV exports, publishing, catalog tables."""
