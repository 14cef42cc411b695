"""Data sources and sinks: typed readers, persistent tables and the shared work directory."""
