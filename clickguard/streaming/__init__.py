"""Structured Streaming jobs: sources, stateful rules and idempotent sinks."""
