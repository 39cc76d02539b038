"""End-to-end pipelines composed from the operators, sources and streaming pieces."""
