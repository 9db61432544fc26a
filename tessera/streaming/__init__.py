"""Structured Streaming jobs: running counts, sliding windows, dedupe and sinks."""
