"""Structured Streaming: sinks for the raw table and the windowed aggregates, the
ingest fan-out, the deduplicating stream and a progress-log listener."""
