"""Structured Streaming: the tracker with persistent per-track state, and the streaming jobs."""
