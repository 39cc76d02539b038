"""Structured Streaming pieces: file and table streams, checkpointed sinks, stream
deduplication and per-micro-batch dimension merges."""
