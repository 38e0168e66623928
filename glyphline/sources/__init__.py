"""Data sources and sinks: files, archives, tables, named streams and the model registry."""
