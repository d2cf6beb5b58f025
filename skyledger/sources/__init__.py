"""Data sources and sinks: files, databases and the forecast service."""
